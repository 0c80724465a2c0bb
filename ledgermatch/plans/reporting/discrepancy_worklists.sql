SELECT claim_id, patient_id, date_of_service, provider_name, insurance_company, charges_amount, benefit_amount,
       total_transaction_value, claim_status, reconciliation_status, variance
FROM ${reconcile_claims}
WHERE reconciliation_status IN ('OVERPAID', 'UNDERPAID')
