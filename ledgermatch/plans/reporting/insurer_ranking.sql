SELECT row_number() OVER (ORDER BY coalesce(sum(variance), 0) DESC, insurance_company NULLS LAST) AS variance_rank,
       insurance_company, count(*) AS claim_count, coalesce(sum(variance), 0) AS total_variance,
       CAST(sum(variance) AS DOUBLE) / count(variance) AS avg_variance
FROM ${reconcile_claims}
GROUP BY insurance_company
