-- Every archived line with its file's header state. `accepted` is null on headers and empty lines.
WITH raw AS (
    SELECT 'claims' AS file_kind, *, [3] AS dates, [4, 5] AS amounts,
           ['claim_id', 'patient_id', 'date_of_service', 'charges_amount', 'benefit_amount', 'claim_status',
            'provider_name', 'insurance_company'] AS needed
    FROM claim_csv_lines
    UNION ALL
    SELECT 'invoices', *, [5], [4],
           ['invoice_id', 'claim_id', 'type_of_bill', 'transaction_value', 'invoice_date', 'payment_status',
            'payment_method']
    FROM invoice_csv_lines
), cleaned AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS line
    FROM raw
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM cleaned
), bound AS (
    SELECT l.*, len(l.fields) = len(h.fields) AS complete,
           CASE WHEN h.fields = l.needed THEN 'standard'
                WHEN list_sort([name FOR name IN h.fields IF list_contains(l.needed, name)]) = list_sort(l.needed)
                    THEN 'rearranged'
                ELSE 'unusable' END AS header_state,
           [l.fields[list_position(h.fields, name)] FOR name IN l.needed] AS cells
    FROM split l
    LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_kind, file_name)
)
SELECT file_kind, file_name, line_no, line_text, header_state, cells,
       CASE WHEN line_no <> 1 AND line <> '' THEN coalesce(
           header_state <> 'unusable' AND complete
           AND list_bool_and([coalesce(regexp_full_match(cells[i], '-?[0-9]{1,15}(\.[0-9]+)?'), true) FOR i IN amounts])
           AND list_bool_and([cells[i] IS NULL OR (regexp_full_match(cells[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND cells[i] >= '0001' AND TRY_CAST(cells[i] AS DATE) IS NOT NULL) FOR i IN dates]),
           false) END AS accepted
FROM bound
