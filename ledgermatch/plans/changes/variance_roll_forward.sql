WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS close_month
    FROM (SELECT received_at FROM claim_changes UNION ALL SELECT received_at FROM invoice_feed)
), moments AS (
    SELECT close_month, side, close_month + to_months(side) AS cutoff FROM months, (VALUES (0), (1)) sides(side)
), changes AS (
    SELECT * FROM moments JOIN claim_changes ON received_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY close_month, side, claim_id ORDER BY changed_at DESC, change_id DESC) = 1
), postings AS (
    SELECT * FROM moments JOIN invoice_feed ON received_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY close_month, side, invoice_id ORDER BY posted_at DESC, posting_id DESC) = 1
), claims_then AS (
    SELECT close_month, side, claim_id, insurance_company, benefit_amount
    FROM (SELECT * FROM moments, claims) ANTI JOIN changes USING (close_month, side, claim_id)
    UNION ALL
    SELECT close_month, side, claim_id, insurance_company, benefit_amount FROM changes WHERE change_type <> 'delete'
), totals_then AS (
    SELECT close_month, side, claim_id, sum(transaction_value) AS invoiced
    FROM (
        SELECT close_month, side, claim_id, transaction_value
        FROM (SELECT * FROM moments, invoices) ANTI JOIN postings USING (close_month, side, invoice_id)
        UNION ALL
        SELECT close_month, side, claim_id, transaction_value FROM postings
    )
    GROUP BY ALL
), accounts AS (
    SELECT close_month, insurance_company, claim_id,
        sum(coalesce(invoiced, 0)) FILTER (side = 0) AS invoiced_before,
        sum(coalesce(invoiced, 0)) FILTER (side = 1) AS invoiced_after,
        sum(benefit_amount) FILTER (side = 0) AS benefit_before,
        sum(benefit_amount) FILTER (side = 1) AS benefit_after
    FROM claims_then LEFT JOIN totals_then USING (close_month, side, claim_id)
    WHERE benefit_amount IS NOT NULL
    GROUP BY ALL
)
SELECT close_month, insurance_company,
    coalesce(sum(invoiced_before - benefit_before), 0) AS opening_variance,
    coalesce(sum(invoiced_after - benefit_after) FILTER (benefit_before IS NULL), 0) AS entered_variance,
    coalesce(sum(invoiced_before - benefit_before) FILTER (benefit_after IS NULL), 0) AS exited_variance,
    coalesce(sum(invoiced_after - invoiced_before), 0) AS invoiced_change,
    coalesce(sum(benefit_after - benefit_before), 0) AS benefit_change,
    coalesce(sum(invoiced_after - benefit_after), 0) AS closing_variance
FROM accounts
GROUP BY ALL
