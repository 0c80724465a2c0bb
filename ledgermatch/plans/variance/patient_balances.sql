SELECT coalesce(p.patient_id, r.patient_id) AS patient_id, p.patient_id IS NOT NULL AS registered, insurance_plan,
       count(reconciliation_status) AS claim_count, coalesce(sum(charges_amount), 0) AS total_charges,
       coalesce(sum(benefit_amount), 0) AS total_benefit, coalesce(sum(total_transaction_value), 0) AS total_invoiced,
       sum(greatest(variance, 0)) AS overpaid_amount, sum(greatest(-variance, 0)) AS underpaid_amount
FROM patients p
FULL JOIN ${reconcile_claims} r ON r.patient_id = p.patient_id
GROUP BY ALL
