WITH neighbours AS (
    SELECT
        *,
        lead(start_date) OVER timeline AS next_start,
        lag((stars, description, language, topic)) OVER timeline AS state_before
    FROM repo_history
    WINDOW timeline AS (PARTITION BY repo_id ORDER BY start_date)
),
findings AS (
    SELECT repo_id, start_date, unnest([
        CASE WHEN end_date < next_start THEN 'gap' END,
        CASE WHEN coalesce(end_date, 'infinity') > next_start THEN 'overlap' END,
        CASE WHEN end_date <= start_date THEN 'empty_interval' END,
        CASE WHEN next_start IS NULL AND end_date IS NOT NULL THEN 'not_open' END,
        CASE WHEN is_current = (end_date IS NOT NULL) THEN 'flag_mismatch' END,
        CASE WHEN (stars, description, language, topic) IS NOT DISTINCT FROM state_before
            THEN 'redundant' END
    ]) AS fault
    FROM neighbours
)
SELECT * FROM findings WHERE fault IS NOT NULL
