WITH cells AS (
    SELECT service_month, lag_months, amount, date_diff('month', service_month, DATE '2024-12-31') AS age
    FROM ${payment_lag_triangle}
    WHERE lag_months <= age
), factors AS (
    SELECT k, coalesce(sum(amount) FILTER (lag_months <= k + 1) / nullif(sum(amount) FILTER (lag_months <= k), 0), 1)
               AS factor
    FROM range(12) steps (k)
    JOIN cells ON age > k
    GROUP BY k
)
SELECT service_month, sum(amount) AS invoiced_amount,
       sum(amount) * coalesce((SELECT product(factor) FROM factors WHERE k >= age), 1) AS estimated_final
FROM cells
GROUP BY service_month, age
