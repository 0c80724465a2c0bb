WITH queued AS (
    SELECT insurance_company, provider_name, claim_id, variance,
           sum(abs(variance)) OVER (
               PARTITION BY insurance_company, provider_name, variance > 0
               ORDER BY date_of_service, claim_id, abs(variance) ROWS UNBOUNDED PRECEDING) AS ends_at,
           ends_at - abs(variance) AS starts_at
    FROM ${reconcile_claims}
    WHERE claim_id IS NOT NULL AND variance <> 0
)
SELECT insurance_company, provider_name,
       row_number() OVER (PARTITION BY insurance_company, provider_name ORDER BY o.ends_at, u.ends_at) AS offset_no,
       o.claim_id AS overpaid_claim_id, u.claim_id AS underpaid_claim_id,
       least(o.ends_at, u.ends_at) - greatest(o.starts_at, u.starts_at) AS offset_amount
FROM queued o
JOIN queued u USING (insurance_company, provider_name)
WHERE o.variance > 0 AND u.variance < 0 AND o.starts_at < u.ends_at AND u.starts_at < o.ends_at
