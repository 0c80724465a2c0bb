WITH checked AS (
    SELECT *, invoice_id IS NULL OR row_number() OVER (
               PARTITION BY invoice_id
               ORDER BY invoice_date DESC NULLS LAST, transaction_value DESC NULLS LAST, claim_id DESC NULLS LAST
           ) = 1 AS is_kept
    FROM invoices
), sums AS (
    SELECT claim_id, sum(transaction_value) FILTER (is_kept) AS kept,
           sum(transaction_value) FILTER (NOT is_kept) AS removed
    FROM checked
    GROUP BY claim_id
)
SELECT c.claim_id, benefit_amount, coalesce(kept, 0) AS total_transaction_value,
       total_transaction_value - benefit_amount AS variance,
       CASE WHEN variance = 0 THEN 'BALANCED' WHEN variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END
           AS reconciliation_status,
       coalesce(removed, 0) AS removed_value
FROM ${distinct_claims} c
LEFT JOIN sums s ON s.claim_id = c.claim_id
