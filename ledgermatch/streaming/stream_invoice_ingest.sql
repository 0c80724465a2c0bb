SELECT DISTINCT * EXCLUDE (received_at),
       CASE WHEN claim_id IS NULL THEN 'no_claim_id' WHEN transaction_value IS NULL THEN 'no_value' ELSE 'accepted' END
           AS outcome
FROM invoice_feed
