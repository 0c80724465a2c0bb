SELECT claim_id, max(benefit_amount) AS benefit_amount, min(date_of_service) AS served_on
FROM claims
WHERE claim_id IS NOT NULL
GROUP BY claim_id
