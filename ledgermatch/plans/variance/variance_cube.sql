SELECT CAST(grouping(insurance_company, provider_name, claim_status) AS INT) AS rollup_level,
       insurance_company, provider_name, claim_status, count(*) AS claim_count,
       count(DISTINCT patient_id) AS patient_count,
       coalesce(sum(greatest(variance, 0)), 0) AS overpaid_amount,
       coalesce(sum(greatest(-variance, 0)), 0) AS underpaid_amount, coalesce(sum(variance), 0) AS total_variance
FROM ${reconcile_claims}
GROUP BY CUBE (insurance_company, provider_name, claim_status)
