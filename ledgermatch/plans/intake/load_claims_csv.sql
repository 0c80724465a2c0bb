SELECT file_name, cells[1] AS claim_id, cells[2] AS patient_id, TRY_CAST(cells[3] AS DATE) AS date_of_service,
       TRY_CAST(cells[4] AS DECIMAL(18, 2)) AS charges_amount, TRY_CAST(cells[5] AS DECIMAL(18, 2)) AS benefit_amount,
       cells[6] AS claim_status, cells[7] AS provider_name, cells[8] AS insurance_company
FROM ${screened_csv_lines}
WHERE file_kind = 'claims' AND accepted
