SELECT
    run_ts,
    seq,
    search_query,
    repo_id,
    body ->> '$.name' AS name,
    body ->> '$.description' AS description,
    body ->> '$.language' AS language,
    CASE WHEN json_type(body, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.stargazers_count' AS BIGINT) END AS stars,
    topic
FROM $judged_hits
WHERE reason IS NULL
