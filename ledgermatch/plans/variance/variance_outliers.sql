WITH discrepancies AS (
    SELECT claim_id, provider_name, variance FROM ${reconcile_claims} WHERE variance <> 0
), quartiles AS (
    SELECT provider_name,
           list(variance ORDER BY variance)[(count(*) + 3) // 4] AS lower_quartile,
           list(variance ORDER BY variance)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM discrepancies
    GROUP BY provider_name
    HAVING count(*) >= 20
)
SELECT d.*, lower_quartile, upper_quartile
FROM discrepancies d
JOIN quartiles q ON q.provider_name IS NOT DISTINCT FROM d.provider_name
WHERE greatest(lower_quartile - variance, variance - upper_quartile) > 3 * (upper_quartile - lower_quartile)
