WITH bands AS (
    SELECT insurance_company,
           CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
                WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band,
           count(*) AS claim_count, sum(-variance) AS underpaid_amount
    FROM (SELECT *, DATE '2024-12-31' - date_of_service AS age FROM ${reconcile_claims})
    WHERE variance < 0
    GROUP BY ALL
)
SELECT *, CAST(underpaid_amount AS DOUBLE) / sum(underpaid_amount) OVER (PARTITION BY insurance_company)
              AS share_of_insurer
FROM bands
