WITH counted AS (
    SELECT * FROM invoice_feed ANTI JOIN invoices USING (invoice_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, posting_id) = 1
)
SELECT posting_id, claim_id, invoice_id, received_at,
       total_transaction_value + sum(coalesce(transaction_value, 0)) OVER (
           PARTITION BY claim_id ORDER BY received_at, posting_id) AS running_total,
       running_total - benefit_amount AS excess
FROM counted
JOIN ${claim_balances} USING (claim_id)
QUALIFY running_total > benefit_amount AND running_total - transaction_value <= benefit_amount
