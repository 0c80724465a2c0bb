WITH figures AS ${reconciliation_statistics},
insurer_cents AS (
    SELECT insurance_company, CAST(abs(sum(variance)) * 100 AS HUGEINT) AS cents, count(variance) AS n
    FROM ${reconcile_claims}
    GROUP BY insurance_company
), lines AS (
    SELECT shown_in AS section, place AS row_position, caption AS label,
           CASE WHEN NOT is_amount THEN coalesce(claim_count, 0) END AS claims,
           CASE WHEN NOT is_amount THEN pct END AS pct,
           CASE WHEN is_amount THEN CAST(amount * 100 AS HUGEINT) END AS amount_text, NULL AS average_text
    FROM (VALUES ('summary', 1, 'Total Claims', 'all', 'all', false),
                 ('summary', 2, 'Balanced Claims', 'reconciliation', 'BALANCED', false),
                 ('summary', 3, 'Overpaid Claims', 'reconciliation', 'OVERPAID', false),
                 ('summary', 4, 'Underpaid Claims', 'reconciliation', 'UNDERPAID', false),
                 ('summary', 5, 'Total Overpaid Amount', 'reconciliation', 'OVERPAID', true),
                 ('summary', 6, 'Total Underpaid Amount', 'reconciliation', 'UNDERPAID', true),
                 ('claim_status', 1, 'Approved Claims', 'claim_status', 'Approved', false),
                 ('claim_status', 2, 'Pending Claims', 'claim_status', 'Pending', false),
                 ('claim_status', 3, 'Denied Claims', 'claim_status', 'Denied', false)
         ) captions (shown_in, place, caption, section, label, is_amount)
    LEFT JOIN figures USING (section, label)
    UNION ALL
    SELECT section, variance_rank, coalesce(label, ''), claim_count, NULL, CAST(amount * 100 AS HUGEINT),
           CASE WHEN section = 'insurer' THEN sign(amount) * (cents // n + CASE
               WHEN 2 * (cents % n) > n THEN 1 WHEN 2 * (cents % n) = n THEN cents // n % 2 ELSE 0 END) END
    FROM figures
    LEFT JOIN insurer_cents ON insurance_company IS NOT DISTINCT FROM label
    WHERE section IN ('provider', 'insurer')
)
SELECT section, row_position, label,
       coalesce(format('{:,}', claims), '') AS count_text,
       coalesce(printf('%.1f%%', pct), '') AS percent_text,
       coalesce(format('${}{:,}.{:02d}', if(COLUMNS('_text') < 0, '-', ''),
                       CAST(abs(COLUMNS('_text')) // 100 AS BIGINT), CAST(abs(COLUMNS('_text')) % 100 AS INT)), '')
FROM lines
