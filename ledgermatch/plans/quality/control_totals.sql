WITH ledger AS (
    SELECT sum(transaction_value) AS ledger_total,
           sum(transaction_value) FILTER (i.claim_id IS NULL) AS unkeyed_total,
           sum(transaction_value) FILTER (i.claim_id IS NOT NULL AND c.claim_id IS NULL) AS orphan_total,
           sum(transaction_value) FILTER (c.claim_id IS NOT NULL) AS matched_total
    FROM invoices i
    LEFT JOIN ${distinct_claims} c ON c.claim_id = i.claim_id
), result AS (
    SELECT sum(total_transaction_value) FILTER (copy_no > 1) AS recounted_total,
           sum(total_transaction_value) AS reconciled_total,
           sum(total_transaction_value) FILTER (benefit_amount IS NULL) AS unpriced_total,
           sum(benefit_amount) AS benefit_total, sum(variance) AS net_variance
    FROM (SELECT *, row_number() OVER (PARTITION BY claim_id) AS copy_no FROM ${reconcile_claims})
)
SELECT coalesce(COLUMNS(*), 0) FROM ledger POSITIONAL JOIN result
