SELECT claim_status, count(*) AS claim_count,
       count(*) FILTER (reconciliation_status = 'BALANCED') AS balanced,
       count(*) FILTER (reconciliation_status = 'OVERPAID') AS overpaid,
       count(*) FILTER (reconciliation_status = 'UNDERPAID') AS underpaid,
       sum(greatest(variance, 0)) AS overpaid_amount, sum(greatest(-variance, 0)) AS underpaid_amount
FROM ${reconcile_claims}
GROUP BY claim_status
