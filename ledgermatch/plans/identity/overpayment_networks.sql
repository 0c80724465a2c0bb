WITH RECURSIVE links AS (
    SELECT patient_id, provider_name, sum(variance) FILTER (variance > 0) AS overpaid
    FROM ${reconcile_claims}
    WHERE patient_id IS NOT NULL AND provider_name IS NOT NULL
    GROUP BY patient_id, provider_name
    HAVING count(*) FILTER (variance > 0) >= 2 AND 2 * count(*) FILTER (variance > 0) > count(*)
), neighbours AS (
    SELECT DISTINCT a.provider_name AS one, b.provider_name AS other FROM links a JOIN links b USING (patient_id)
), reach (provider_name, reached) AS (
    SELECT provider_name, provider_name FROM links
    UNION
    SELECT provider_name, other FROM reach JOIN neighbours ON one = reached
), members AS (
    SELECT provider_name, min(reached) AS network_id FROM reach GROUP BY provider_name
), networks AS (
    SELECT network_id, count(DISTINCT provider_name) AS provider_count, count(DISTINCT patient_id) AS patient_count,
           sum(overpaid) AS network_overpaid
    FROM links
    JOIN members USING (provider_name)
    GROUP BY network_id
)
SELECT * FROM members JOIN networks USING (network_id)
