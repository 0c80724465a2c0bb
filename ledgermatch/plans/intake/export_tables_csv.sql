SELECT nullif(claim_id, '') AS claim_id, nullif(patient_id, '') AS patient_id, date_of_service, charges_amount,
       benefit_amount, nullif(claim_status, '') AS claim_status, nullif(provider_name, '') AS provider_name,
       nullif(insurance_company, '') AS insurance_company
FROM claims
