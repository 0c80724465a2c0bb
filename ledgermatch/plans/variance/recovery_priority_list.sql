SELECT row_number() OVER largest_first AS priority, claim_id, variance,
       sum(variance) OVER largest_first AS cumulative_amount,
       CAST(cumulative_amount AS DOUBLE) / sum(variance) OVER () AS cumulative_share
FROM ${reconcile_claims}
WHERE variance > 0
WINDOW largest_first AS (ORDER BY variance DESC, claim_id NULLS LAST ROWS UNBOUNDED PRECEDING)
QUALIFY (cumulative_amount - variance) * 5 < sum(variance) OVER () * 4
