WITH positive AS (
    SELECT claim_id, transaction_value AS value, count(*) AS copies
    FROM invoices
    WHERE transaction_value > 0
    GROUP BY claim_id, transaction_value
), searched AS (
    SELECT c.claim_id, variance, bool_or(a.value = variance) AS has_one,
           min(a.value) FILTER (a.value < b.value OR (a.value = b.value AND a.copies > 1)) AS smaller
    FROM ${claim_balances} c
    LEFT JOIN positive a ON a.claim_id = c.claim_id
    LEFT JOIN positive b ON b.claim_id = c.claim_id AND b.value = variance - a.value
    WHERE variance > 0
    GROUP BY c.claim_id, variance
)
SELECT claim_id, variance,
       CASE WHEN has_one THEN 'one_invoice' WHEN smaller IS NOT NULL THEN 'two_invoices' ELSE 'unexplained' END
           AS cause,
       CAST(CASE WHEN has_one THEN variance ELSE smaller END AS DECIMAL(18, 2)) AS first_value,
       CAST(CASE WHEN NOT has_one THEN variance - smaller END AS DECIMAL(18, 2)) AS second_value
FROM searched
