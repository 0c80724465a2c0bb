SELECT 'claim_only' AS side, claim_id, count(*) AS row_count, coalesce(sum(benefit_amount), 0) AS amount
FROM claims ANTI JOIN invoices USING (claim_id)
GROUP BY claim_id
UNION ALL
SELECT 'invoice_only', claim_id, count(*), coalesce(sum(transaction_value), 0)
FROM invoices ANTI JOIN claims USING (claim_id)
GROUP BY claim_id
