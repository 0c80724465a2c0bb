WITH payable AS (
    SELECT * FROM ${distinct_claims} WHERE benefit_amount > 0
), days AS (
    SELECT DISTINCT claim_id, invoice_date AS day,
           sum(transaction_value) OVER (PARTITION BY claim_id ORDER BY invoice_date) >= benefit_amount AS covered
    FROM invoices
    JOIN payable USING (claim_id)
    WHERE invoice_date IS NOT NULL AND transaction_value IS NOT NULL
), in_context AS (
    SELECT *, lag(covered) OVER (PARTITION BY claim_id ORDER BY day) AS was_covered,
           bool_and(covered) OVER (PARTITION BY claim_id ORDER BY day DESC) AS stays_covered
    FROM days
)
SELECT claim_id, min(day) FILTER (covered) AS first_covered,
       count(*) FILTER (was_covered AND NOT covered) AS times_reopened,
       min(day) FILTER (stays_covered) AS settled_on, CAST(settled_on - served_on AS INT) AS days_to_settle
FROM payable
LEFT JOIN in_context USING (claim_id)
GROUP BY claim_id, served_on
