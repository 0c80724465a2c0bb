SELECT c.claim_id, c.benefit_amount,
       coalesce(t.invoice_count, 0) AS invoice_count,
       coalesce(t.total_transaction_value, 0) AS total_transaction_value,
       coalesce(t.total_transaction_value, 0) - c.benefit_amount AS variance,
       CASE WHEN variance = 0 THEN 'BALANCED' WHEN variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END
           AS reconciliation_status
FROM ${distinct_claims} c
LEFT JOIN ${invoice_totals} t ON t.claim_id = c.claim_id
