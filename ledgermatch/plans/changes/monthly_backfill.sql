SELECT coalesce(strftime(date_of_service, '%Y-%m'), 'unknown') AS service_month, count(*) AS claim_count,
       count(*) FILTER (reconciliation_status = 'BALANCED') AS balanced,
       count(*) FILTER (reconciliation_status = 'OVERPAID') AS overpaid,
       count(*) FILTER (reconciliation_status = 'UNDERPAID') AS underpaid,
       coalesce(sum(variance), 0) AS total_variance
FROM ${reconcile_claims}
GROUP BY ALL
