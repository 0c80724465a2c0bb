WITH month_ends AS (
    SELECT DISTINCT last_day(date_of_service) AS month_end FROM claims
), invoiced AS (
    SELECT month_end, claim_id, sum(transaction_value) AS amount
    FROM month_ends
    JOIN invoices ON invoice_date <= month_end
    GROUP BY month_end, claim_id
), standing AS (
    SELECT month_end, insurance_company, coalesce(amount, 0) - benefit_amount AS variance
    FROM month_ends
    JOIN claims ON date_of_service <= month_end
    LEFT JOIN invoiced USING (month_end, claim_id)
)
SELECT month_end, insurance_company, count(*) FILTER (variance = 0) AS balanced,
       count(*) FILTER (variance > 0) AS overpaid, count(*) FILTER (variance < 0 OR variance IS NULL) AS underpaid,
       sum(greatest(variance, 0)) AS overpaid_amount, sum(greatest(-variance, 0)) AS underpaid_amount
FROM standing
GROUP BY month_end, insurance_company
