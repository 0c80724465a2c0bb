WITH cells AS (
    SELECT insurance_company, CAST(date_trunc('month', date_of_service) AS DATE) AS service_month,
           CAST(greatest(date_diff('month', date_of_service, invoice_date), 0) AS INT) AS lag_months,
           count(*) AS invoice_count, sum(transaction_value) AS amount
    FROM claims
    JOIN invoices USING (claim_id)
    WHERE date_of_service IS NOT NULL AND invoice_date IS NOT NULL AND transaction_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY insurance_company, service_month ORDER BY lag_months) AS cumulative_amount
FROM cells
