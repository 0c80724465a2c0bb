SELECT 'claims' AS table_name, claim_id AS record_id, count(*) AS row_count, count(DISTINCT c) AS version_count,
       concat_ws(',', if(count(DISTINCT [patient_id]) > 1, 'patient_id', NULL),
                      if(count(DISTINCT [date_of_service]) > 1, 'date_of_service', NULL),
                      if(count(DISTINCT [charges_amount]) > 1, 'charges_amount', NULL),
                      if(count(DISTINCT [benefit_amount]) > 1, 'benefit_amount', NULL),
                      if(count(DISTINCT [claim_status]) > 1, 'claim_status', NULL),
                      if(count(DISTINCT [provider_name]) > 1, 'provider_name', NULL),
                      if(count(DISTINCT [insurance_company]) > 1, 'insurance_company', NULL)) AS differing_columns
FROM claims c
GROUP BY claim_id
HAVING count(claim_id) > 1
UNION ALL
SELECT 'invoices', invoice_id, count(*), count(DISTINCT i),
       concat_ws(',', if(count(DISTINCT [claim_id]) > 1, 'claim_id', NULL),
                      if(count(DISTINCT [type_of_bill]) > 1, 'type_of_bill', NULL),
                      if(count(DISTINCT [transaction_value]) > 1, 'transaction_value', NULL),
                      if(count(DISTINCT [invoice_date]) > 1, 'invoice_date', NULL),
                      if(count(DISTINCT [payment_status]) > 1, 'payment_status', NULL),
                      if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL))
FROM invoices i
GROUP BY invoice_id
HAVING count(invoice_id) > 1
