WITH claims AS ${load_claims_csv}, invoices AS ${load_invoices_csv}
SELECT count(*) AS total_claims,
       count(*) FILTER (reconciliation_status = 'BALANCED') AS balanced,
       coalesce(balanced / nullif(total_claims, 0) * 100, 0) AS balanced_pct,
       count(*) FILTER (reconciliation_status = 'OVERPAID') AS overpaid,
       coalesce(overpaid / nullif(total_claims, 0) * 100, 0) AS overpaid_pct,
       count(*) FILTER (reconciliation_status = 'UNDERPAID') AS underpaid,
       coalesce(underpaid / nullif(total_claims, 0) * 100, 0) AS underpaid_pct,
       coalesce(sum(variance) FILTER (variance > 0), 0) AS total_overpaid_amount,
       coalesce(sum(-variance) FILTER (variance < 0), 0) AS total_underpaid_amount,
       (SELECT count(*) FROM ${screened_csv_lines} WHERE file_kind = 'claims' AND NOT accepted)
           AS rejected_claim_lines,
       (SELECT count(*) FROM ${screened_csv_lines} WHERE file_kind = 'invoices' AND NOT accepted)
           AS rejected_invoice_lines
FROM ${reconcile_claims}
