SELECT
    run_ts,
    count(*) AS hits,
    count(DISTINCT search_query) AS searches,
    count(*) FILTER (payload IS NULL) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM raw_repos)
GROUP BY run_ts
