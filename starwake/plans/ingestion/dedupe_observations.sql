SELECT
    run_ts, repo_id, seq, search_query, name, description, language, stars, topic,
    $tracked_fingerprint AS fingerprint,
    count(*) OVER (PARTITION BY run_ts, repo_id) AS hits
FROM $parse_raw
QUALIFY seq = min(seq) OVER (PARTITION BY run_ts, repo_id)
