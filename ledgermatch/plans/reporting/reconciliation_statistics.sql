WITH reconciled AS ${reconcile_claims}
SELECT section, label, variance_rank, claim_count, pct, amount, avg_variance
FROM (
    SELECT 'all' AS section, 'all' AS label, count(*) AS claim_count FROM reconciled
    UNION ALL BY NAME
    SELECT 'reconciliation' AS section, label, count(reconciliation_status) AS claim_count,
           coalesce(count(reconciliation_status) / (SELECT nullif(count(*), 0) FROM reconciled) * 100, 0) AS pct,
           abs(coalesce(sum(variance), 0)) AS amount
    FROM (VALUES ('BALANCED'), ('OVERPAID'), ('UNDERPAID')) statuses (label)
    LEFT JOIN reconciled ON reconciliation_status = label
    GROUP BY label
    UNION ALL BY NAME
    SELECT 'claim_status' AS section, claim_status AS label, count(*) AS claim_count
    FROM reconciled
    GROUP BY claim_status
    UNION ALL BY NAME
    SELECT 'provider' AS section, provider_name AS label, variance_rank, claim_count, total_variance AS amount
    FROM ${top_providers}
    UNION ALL BY NAME
    SELECT 'insurer' AS section, insurance_company AS label, variance_rank, claim_count, total_variance AS amount,
           avg_variance
    FROM ${insurer_ranking}
)
