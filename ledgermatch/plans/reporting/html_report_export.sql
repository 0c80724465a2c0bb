WITH cells AS (
    SELECT claim_id,
           [replace(replace(replace(replace(replace(replace(coalesce(text, ''),
                '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(10), '&#10;'), chr(13), '&#13;')
            FOR text IN [claim_id, patient_id, CAST(date_of_service AS VARCHAR), provider_name, insurance_company,
                         claim_status]] AS texts,
           [coalesce('$' || if(amount < 0, '-', '') || format('{:,}', CAST(trunc(abs(amount)) AS BIGINT))
                         || right(CAST(amount AS VARCHAR), 3), '')
            FOR amount IN [charges_amount, benefit_amount, total_transaction_value, variance]] AS amounts,
           CASE claim_status WHEN 'Approved' THEN 'status-balanced' WHEN 'Denied' THEN 'status-overpaid'
                             WHEN 'Pending' THEN 'status-underpaid' ELSE '' END AS claim_class,
           reconciliation_status AS status
    FROM ${reconcile_claims}
), rendered AS (
    SELECT claim_id, '<tr><td>' || array_to_string(texts[1:5] || amounts[1:3] || [
               '<span class="status-badge ' || claim_class || '">' || texts[6] || '</span>',
               '<span class="status-badge status-' || lower(status) || '">' || status || '</span>',
               amounts[4]], '</td><td>') || '</td></tr>' AS html
    FROM cells
)
SELECT row_number() OVER (ORDER BY length(claim_id) NULLS LAST, claim_id, html) AS row_position, html
FROM rendered
