SELECT p.posting_id, p.claim_id, p.posted_at,
       CASE WHEN c.change_type = 'delete' THEN 'deleted' WHEN c.change_id IS NOT NULL THEN 'change'
            WHEN s.claim_id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS basis,
       c.change_id,
       CASE basis WHEN 'change' THEN c.benefit_amount WHEN 'snapshot' THEN s.benefit_amount END AS benefit_amount
FROM invoice_feed p
LEFT JOIN claim_changes c ON c.claim_id = p.claim_id AND c.changed_at <= p.posted_at
LEFT JOIN ${distinct_claims} s ON s.claim_id = p.claim_id
QUALIFY row_number() OVER (PARTITION BY p.posting_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
