SELECT sum(abs(variance)) OVER (ORDER BY claim_id NULLS LAST, variance ROWS UNBOUNDED PRECEDING) AS cumulative_amount,
       claim_id, variance,
       CAST(CAST(floor(cumulative_amount + 5000) AS HUGEINT) // 10000
            - CAST(floor(cumulative_amount - abs(variance) + 5000) AS HUGEINT) // 10000 AS BIGINT) AS hits
FROM ${reconcile_claims}
WHERE variance <> 0
QUALIFY hits > 0
