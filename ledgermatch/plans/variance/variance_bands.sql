SELECT insurance_company, reconciliation_status,
       CASE WHEN variance IS NULL THEN 'unknown' WHEN variance = 0 THEN 'none'
            WHEN abs(variance) <= 1 THEN 'up_to_1' WHEN abs(variance) <= 10 THEN 'up_to_10'
            WHEN abs(variance) <= 100 THEN 'up_to_100' WHEN abs(variance) <= 1000 THEN 'up_to_1000'
            ELSE 'over_1000' END AS size_band,
       count(*) AS claim_count, coalesce(sum(variance), 0) AS total_variance
FROM ${reconcile_claims}
GROUP BY ALL
