SELECT insurance_company, claim_status, count(*) AS claim_count, coalesce(sum(benefit_amount), 0) AS total_benefit
FROM ${merge_claim_changes}
GROUP BY insurance_company, claim_status
