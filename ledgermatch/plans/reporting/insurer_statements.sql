SELECT insurance_company, provider_name, count(*) AS claim_count,
       sum(greatest(variance, 0)) AS overpaid_amount, sum(greatest(-variance, 0)) AS underpaid_amount,
       sum(variance) AS net_variance
FROM ${reconcile_claims}
WHERE variance <> 0
GROUP BY insurance_company, provider_name
