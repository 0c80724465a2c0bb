SELECT claim_id, row_number() OVER entries AS entry_no, invoice_id, invoice_date, transaction_value,
       sum(coalesce(transaction_value, 0)) OVER entries AS running_total,
       running_total - benefit_amount AS running_variance,
       CASE WHEN running_variance = 0 THEN 'BALANCED' WHEN running_variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END
           AS running_status
FROM invoices
JOIN ${distinct_claims} USING (claim_id)
WINDOW entries AS (PARTITION BY claim_id ORDER BY invoice_date, invoice_id, transaction_value ROWS UNBOUNDED PRECEDING)
