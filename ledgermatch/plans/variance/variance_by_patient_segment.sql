SELECT state, insurance_plan,
       CASE WHEN age BETWEEN 18 AND 34 THEN '18-34' WHEN age BETWEEN 35 AND 49 THEN '35-49'
            WHEN age BETWEEN 50 AND 64 THEN '50-64' WHEN age BETWEEN 65 AND 90 THEN '65-90'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT patient_id) AS patient_count, count(*) AS claim_count,
       coalesce(sum(variance), 0) AS total_variance, CAST(sum(variance) AS DOUBLE) / count(variance) AS avg_variance
FROM ${reconcile_claims}
LEFT JOIN patients USING (patient_id)
GROUP BY ALL
