WITH per_moment AS (
    SELECT *, CASE WHEN change_type = 'delete' THEN ['gone'] ELSE [claim_status, CAST(benefit_amount AS VARCHAR)] END
                  AS state
    FROM claim_changes
    QUALIFY row_number() OVER (PARTITION BY claim_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM per_moment
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY claim_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY claim_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY changed_at) AS version_no, claim_status,
       benefit_amount, changed_at AS valid_from, valid_to
FROM periods
WHERE change_type <> 'delete'
