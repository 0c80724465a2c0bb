WITH line_totals AS (
    SELECT l_orderkey, sum(TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(18, 2))) AS amount
    FROM lineitem
    WHERE abs(l_extendedprice) < 1e15
    GROUP BY l_orderkey
)
SELECT o_orderkey,
       CASE WHEN abs(o_totalprice) < 1e15 THEN TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)) END
           AS expected_amount,
       coalesce(amount, 0) AS actual_amount,
       actual_amount - expected_amount AS variance,
       CASE WHEN variance = 0 THEN 'BALANCED' WHEN variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END
           AS reconciliation_status
FROM orders
LEFT JOIN line_totals ON l_orderkey = o_orderkey
