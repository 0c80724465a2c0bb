WITH postings AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY posted_at, posting_id) AS version_no
    FROM (SELECT DISTINCT * FROM invoice_feed)
), versions AS (
    SELECT invoice_id, 0 AS version_no, claim_id, transaction_value FROM invoices
    UNION ALL
    SELECT invoice_id, version_no, claim_id, transaction_value FROM postings
)
SELECT p.posting_id, v.claim_id, p.invoice_id, p.posted_at,
       sum(if(v.version_no = p.version_no, v.transaction_value, -v.transaction_value)) AS adjustment
FROM postings p
JOIN versions v ON v.invoice_id = p.invoice_id AND v.version_no IN (p.version_no, p.version_no - 1)
GROUP BY ALL
HAVING adjustment <> 0
