SELECT change_id, c.claim_id, changed_at AS opened_at, count(DISTINCT invoice_id) AS invoice_count,
       min(posted_at) AS first_posted_at
FROM claim_changes c
LEFT JOIN invoice_feed p ON p.claim_id = c.claim_id AND posted_at BETWEEN changed_at AND changed_at + INTERVAL 720 HOUR
WHERE change_type = 'insert'
GROUP BY change_id, c.claim_id, changed_at
