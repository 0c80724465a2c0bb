WITH latest AS (
    SELECT * FROM claim_changes
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM claims ANTI JOIN latest USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at) FROM latest WHERE change_type <> 'delete'
