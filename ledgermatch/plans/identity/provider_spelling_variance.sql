WITH spellings AS (
    SELECT provider_name, count(*) AS claims, sum(variance) AS variance FROM ${reconcile_claims} GROUP BY provider_name
)
SELECT nullif(trim(regexp_replace(lower(provider_name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS provider_key,
       first(provider_name ORDER BY claims DESC, provider_name) FILTER (provider_name IS NOT NULL) AS display_name,
       count(provider_name) AS spelling_count, CAST(sum(claims) AS BIGINT) AS claim_count,
       coalesce(sum(variance), 0) AS total_variance
FROM spellings
GROUP BY provider_key
