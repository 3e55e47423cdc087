SELECT
    run_ts,
    r.search_query,
    count(*) AS deliveries,
    count(DISTINCT seq) AS hits,
    count(DISTINCT seq) FILTER (reason IS NOT NULL) AS invalid_hits,
    count(DISTINCT seq) FILTER (r.landed_at > run_ts + INTERVAL 1 HOUR) AS late_hits,
    count(DISTINCT repo_id) FILTER (reason IS NULL) AS repos,
    max(r.landed_at) AS last_landed_at
FROM raw_repos r
JOIN $judged_hits j USING (run_ts, seq)
GROUP BY run_ts, r.search_query
