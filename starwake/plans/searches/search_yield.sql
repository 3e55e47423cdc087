WITH judged AS (
    SELECT
        *,
        seq = min(seq) OVER (PARTITION BY run_ts, repo_id) AS kept,
        count(DISTINCT search_query) OVER (PARTITION BY repo_id) = 1 AS alone
    FROM $parse_raw
)
SELECT
    search_query,
    count(*) AS hits,
    count(DISTINCT repo_id) AS repos,
    count(*) FILTER (kept) AS kept_hits,
    count(DISTINCT repo_id) FILTER (alone) AS exclusive_repos,
    100 * (hits - kept_hits) / hits AS duplicate_pct
FROM judged
GROUP BY search_query
