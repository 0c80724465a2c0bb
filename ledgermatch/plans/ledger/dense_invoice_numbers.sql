WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY length(claim_id), claim_id, invoice_date, invoice_id, transaction_value) AS n
    FROM invoices
)
SELECT printf('I%07d', n) AS new_invoice_id, row_number() OVER (PARTITION BY claim_id ORDER BY n) AS place_in_claim,
       claim_id, invoice_date, invoice_id, transaction_value
FROM numbered
