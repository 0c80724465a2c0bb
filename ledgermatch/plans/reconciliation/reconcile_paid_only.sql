WITH split AS (
    SELECT claim_id,
           sum(transaction_value) FILTER (payment_status = 'Paid') AS paid,
           sum(transaction_value) FILTER (payment_status = 'Pending') AS pending,
           sum(transaction_value) FILTER (payment_status = 'Overdue') AS overdue,
           sum(transaction_value) FILTER (coalesce(payment_status, '') NOT IN ('Paid', 'Pending', 'Overdue')) AS other
    FROM invoices
    GROUP BY claim_id
)
SELECT c.claim_id, benefit_amount,
       coalesce(paid, 0) AS paid_total, coalesce(pending, 0) AS pending_total,
       coalesce(overdue, 0) AS overdue_total, coalesce(other, 0) AS other_total,
       paid_total - benefit_amount AS paid_variance,
       CASE WHEN paid_variance = 0 THEN 'BALANCED' WHEN paid_variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END
           AS paid_status
FROM claims c
LEFT JOIN split s ON s.claim_id = c.claim_id
