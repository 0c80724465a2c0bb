WITH postings AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(posted_at) > 86400000000 AS is_late FROM invoice_feed
)
SELECT CAST(make_timestamp(epoch_us(posted_at)) AS DATE) AS posting_day, payment_method, count(*) AS posting_count,
       sum(greatest(transaction_value, 0)) AS positive_amount, sum(least(transaction_value, 0)) AS negative_amount,
       count(*) FILTER (is_late) AS late_count, coalesce(sum(transaction_value) FILTER (is_late), 0) AS late_amount
FROM postings
GROUP BY ALL
