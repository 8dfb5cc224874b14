WITH RECURSIVE contacts AS (
    SELECT id, unnest([
        'email:' || lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
        'phone:' || regexp_replace(phone, '[^0-9]', '', 'g')
    ]) AS contact
    FROM raw_users
),
links AS (
    SELECT a.id AS here, b.id AS there FROM contacts a JOIN contacts b USING (contact)
    WHERE contact NOT IN ('email:', 'phone:', 'phone:999000000000')
),
reach(id, other) AS (
    SELECT id, id FROM raw_users
    UNION
    SELECT id, there FROM reach JOIN links ON here = other
)
SELECT id AS cliente_id, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY id
