-- Every distinct raw row, with its payload as JSON if that is an object, and why it is rejected.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM raw_repos)
),
identified AS (
    SELECT
        *,
        CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.id' AS BIGINT) END AS repo_id
    FROM parsed
)
SELECT
    *,
    CASE
        WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN repo_id IS NULL THEN 'no_id'
    END AS reason
FROM identified
