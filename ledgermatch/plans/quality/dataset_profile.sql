SELECT *, claim_rows / nullif(patient_rows, 0) AS claims_per_patient,
       invoice_rows / nullif(claim_rows, 0) AS invoices_per_claim
FROM (SELECT (SELECT count(*) FROM patients) AS patient_rows, (SELECT count(*) FROM claims) AS claim_rows,
             (SELECT count(*) FROM invoices) AS invoice_rows)
