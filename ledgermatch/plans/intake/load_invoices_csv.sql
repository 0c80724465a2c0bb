SELECT file_name, cells[1] AS invoice_id, cells[2] AS claim_id, cells[3] AS type_of_bill,
       TRY_CAST(cells[4] AS DECIMAL(18, 2)) AS transaction_value, TRY_CAST(cells[5] AS DATE) AS invoice_date,
       cells[6] AS payment_status, cells[7] AS payment_method
FROM ${screened_csv_lines}
WHERE file_kind = 'invoices' AND accepted
