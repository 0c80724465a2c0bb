WITH gaps AS (
    SELECT *, date_of_service - lag(date_of_service) OVER (
               PARTITION BY patient_id, provider_name, charges_amount ORDER BY date_of_service) AS gap
    FROM claims
    WHERE COLUMNS(['claim_id', 'patient_id', 'provider_name', 'charges_amount', 'date_of_service']) IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (
               PARTITION BY patient_id, provider_name, charges_amount ORDER BY date_of_service) AS run_no
    FROM gaps
)
SELECT patient_id, provider_name, charges_amount, min(date_of_service) AS first_date,
       max(date_of_service) AS last_date, count(DISTINCT claim_id) AS claim_count,
       first(claim_id ORDER BY date_of_service, claim_id) AS first_claim_id,
       CAST(CAST(charges_amount AS DECIMAL(38, 2)) * (claim_count - 1) AS DECIMAL(38, 2)) AS excess_charges
FROM runs
GROUP BY patient_id, provider_name, charges_amount, run_no
HAVING claim_count > 1
