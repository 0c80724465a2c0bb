WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id, transaction_value ORDER BY invoice_date, invoice_id) AS pair_no
    FROM invoices
    WHERE claim_id IS NOT NULL
)
SELECT r.claim_id, -r.transaction_value AS amount, r.pair_no, r.invoice_id AS reversal_invoice_id,
       r.invoice_date AS reversal_date, o.pair_no IS NOT NULL AS paired, o.invoice_id AS original_invoice_id,
       o.invoice_date AS original_date
FROM numbered r
LEFT JOIN numbered o ON o.claim_id = r.claim_id AND o.transaction_value = -r.transaction_value AND o.pair_no = r.pair_no
WHERE r.transaction_value < 0
