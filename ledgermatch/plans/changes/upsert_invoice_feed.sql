WITH latest AS (
    SELECT * FROM invoice_feed
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY posted_at DESC, posting_id DESC) = 1
)
SELECT * FROM invoices ANTI JOIN latest USING (invoice_id)
UNION ALL BY NAME
SELECT * EXCLUDE (posting_id, posted_at, received_at), posting_id AS last_posting_id FROM latest
