WITH verdicts (rule_name, holds) AS (
    SELECT 'patient_age', age BETWEEN 18 AND 90 FROM patients
    UNION ALL SELECT 'claim_key', count(claim_id) OVER (PARTITION BY claim_id) = 1 FROM claims
    UNION ALL SELECT 'claim_patient', patient_id IN (SELECT patient_id FROM patients) FROM claims
    UNION ALL SELECT 'claim_benefit', benefit_amount <= charges_amount FROM claims
    UNION ALL SELECT 'claim_status', claim_status IN ('Approved', 'Pending', 'Denied') FROM claims
    UNION ALL SELECT 'invoice_key', count(invoice_id) OVER (PARTITION BY invoice_id) = 1 FROM invoices
    UNION ALL SELECT 'invoice_claim', claim_id IN (SELECT claim_id FROM claims) FROM invoices
    UNION ALL SELECT 'invoice_type', type_of_bill IN ('fee', 'procedure payment') FROM invoices
    UNION ALL SELECT 'invoice_status', payment_status IN ('Paid', 'Pending', 'Overdue') FROM invoices
)
SELECT name AS rule_name, count(rule_name) AS rows_checked, count(rule_name) FILTER (holds IS NOT TRUE) AS rows_failed
FROM unnest(['patient_age', 'claim_key', 'claim_patient', 'claim_benefit', 'claim_status',
             'invoice_key', 'invoice_claim', 'invoice_type', 'invoice_status']) rules (name)
LEFT JOIN verdicts ON rule_name = name
GROUP BY name
