WITH cells (column_name, key_value) AS (
    SELECT 'invoices.claim_id', claim_id FROM invoices
    UNION ALL SELECT 'claims.patient_id', patient_id FROM claims
    UNION ALL SELECT 'claims.provider_name', provider_name FROM claims
)
SELECT column_name, key_value, CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS filled_rows,
       count(*) AS row_estimate
FROM cells
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY row_estimate * 100 >= filled_rows
