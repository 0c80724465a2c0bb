WITH months AS (
    SELECT provider_name, CAST(date_trunc('month', date_of_service) AS DATE) AS service_month,
           count(*) AS claim_count, sum(variance) AS total_variance
    FROM ${reconcile_claims}
    WHERE date_of_service IS NOT NULL AND variance IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       m.total_variance - sum(e.total_variance) FILTER (date_diff('month', e.service_month, m.service_month) = 1)
           AS change_from_previous,
       CAST(sum(e.total_variance) AS DOUBLE) / sum(e.claim_count) AS trailing_avg_variance
FROM months m
JOIN months e ON e.provider_name IS NOT DISTINCT FROM m.provider_name
             AND date_diff('month', e.service_month, m.service_month) BETWEEN 0 AND 2
GROUP BY m.provider_name, m.service_month, m.claim_count, m.total_variance
