SELECT o.claim_id AS orphan_claim_id, row_count AS invoice_count, amount AS orphan_total,
       count(c.claim_id) AS candidate_count,
       CASE WHEN count(c.claim_id) = 1 THEN min(c.claim_id) END AS suggested_claim_id
FROM ${unmatched_claim_ids} o
LEFT JOIN ${distinct_claims} c
       ON nullif(ltrim(regexp_replace(c.claim_id, '[^0-9]', '', 'g'), '0'), '')
        = ltrim(regexp_replace(o.claim_id, '[^0-9]', '', 'g'), '0')
WHERE side = 'invoice_only' AND o.claim_id IS NOT NULL
GROUP BY o.claim_id, row_count, amount
