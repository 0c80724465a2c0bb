WITH old_run AS ${claim_balances},
new_run AS (
    WITH claims AS ${merge_claim_changes}, invoices AS ${upsert_invoice_feed}
    SELECT * FROM ${claim_balances}
)
SELECT coalesce(o.claim_id, n.claim_id) AS claim_id,
       CASE WHEN o.claim_id IS NULL THEN 'added' WHEN n.claim_id IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       o.total_transaction_value AS old_total, o.variance AS old_variance, o.reconciliation_status AS old_status,
       n.total_transaction_value AS new_total, n.variance AS new_variance, n.reconciliation_status AS new_status
FROM old_run o
FULL JOIN new_run n ON n.claim_id = o.claim_id
WHERE old_total IS DISTINCT FROM new_total OR o.benefit_amount IS DISTINCT FROM n.benefit_amount
