WITH entries AS (
    SELECT claim_id, true AS is_claim, benefit_amount AS amount,
        reconciliation_status = 'BALANCED' AND claim_status IN ('Approved', 'Denied')
            AND date_of_service < DATE '2024-07-01' AS finished
    FROM ${reconcile_claims}
    UNION ALL
    SELECT claim_id, false, transaction_value, payment_status = 'Paid' AND invoice_date < DATE '2024-07-01'
    FROM invoices
)
SELECT claim_id,
    if(claim_id IS NOT NULL AND bool_or(is_claim) AND bool_and(coalesce(finished, false)), 'archive', 'open') AS store,
    count(*) FILTER (is_claim) AS claim_rows,
    count(*) FILTER (NOT is_claim) AS invoice_rows,
    coalesce(sum(amount) FILTER (is_claim), 0) AS benefit_total,
    coalesce(sum(amount) FILTER (NOT is_claim), 0) AS invoice_total
FROM entries
GROUP BY claim_id
