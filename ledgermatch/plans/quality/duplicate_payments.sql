SELECT *, lag(invoice_id) OVER same_payment AS previous_invoice_id,
       CAST(invoice_date - lag(invoice_date) OVER same_payment AS INT) AS days_apart
FROM (SELECT DISTINCT claim_id, transaction_value, invoice_date, invoice_id FROM invoices)
WHERE COLUMNS(*) IS NOT NULL AND transaction_value > 0
WINDOW same_payment AS (PARTITION BY claim_id, transaction_value ORDER BY invoice_date, invoice_id)
QUALIFY previous_invoice_id <> invoice_id AND days_apart <= 7
