SELECT provider_name, reconciliation_status AS direction,
       CAST(row_number() OVER (
           PARTITION BY provider_name, reconciliation_status ORDER BY abs(variance) DESC, claim_id NULLS LAST
       ) AS INT) AS variance_rank,
       claim_id, variance
FROM ${reconcile_claims}
WHERE variance <> 0
QUALIFY variance_rank <= 3
