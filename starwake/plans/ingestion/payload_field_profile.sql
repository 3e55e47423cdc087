WITH accepted AS (
    SELECT run_ts, body, count(*) OVER (PARTITION BY run_ts) AS payloads
    FROM $judged_hits
    WHERE reason IS NULL
),
fields AS (
    SELECT run_ts, payloads, unnest(map_entries(body::MAP(VARCHAR, VARCHAR))) AS field FROM accepted
)
SELECT
    run_ts,
    field.key AS field_name,
    count(*) AS present,
    count(*) FILTER (field.value IS NULL) AS null_values,
    100 * count(*) / any_value(payloads) AS present_pct
FROM fields
GROUP BY run_ts, field.key
