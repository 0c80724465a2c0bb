WITH RECURSIVE folded AS (
    SELECT patient_id, state, CAST(age AS BIGINT) AS age,
           nullif(trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS name
    FROM patients
), variants AS (
    -- Position 0 stands for the whole name; any other for the name without that code point.
    SELECT patient_id, state, age, place, if(place = 0, name, left(name, place - 1) || substr(name, place + 1)) AS rest
    FROM (SELECT *, unnest(range(length(name) + 1)) AS place FROM folded)
), links AS (
    SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
    FROM variants a
    JOIN variants b USING (state, rest)
    WHERE abs(a.age - b.age) <= 1 AND (a.place = b.place OR a.place = 0 OR b.place = 0)
), reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS group_size FROM reach GROUP BY patient_id
