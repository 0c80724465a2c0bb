SELECT claim_id, count(*) AS invoice_count, coalesce(sum(transaction_value), 0) AS total_transaction_value
FROM invoices
GROUP BY claim_id
