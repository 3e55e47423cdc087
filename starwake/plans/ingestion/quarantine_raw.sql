SELECT run_ts, seq, search_query, payload, reason
FROM $judged_hits
WHERE reason IS NOT NULL
