SELECT row_number() OVER (ORDER BY coalesce(sum(variance), 0) DESC, provider_name NULLS LAST) AS variance_rank,
       provider_name, count(*) AS claim_count, coalesce(sum(variance), 0) AS total_variance
FROM ${reconcile_claims}
GROUP BY provider_name
QUALIFY variance_rank <= 5
