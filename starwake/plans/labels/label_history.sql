WITH labelled AS (
    SELECT repo_id, start_date, $keyword_label.topic_reclassified AS topic_reclassified
    FROM repo_history
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY repo_id ORDER BY start_date)
            - row_number() OVER (PARTITION BY repo_id, topic_reclassified ORDER BY start_date)
            AS spell
    FROM labelled
),
spells AS (
    SELECT repo_id, topic_reclassified, min(start_date) AS valid_from, count(*) AS versions
    FROM numbered
    GROUP BY repo_id, topic_reclassified, spell
)
SELECT
    repo_id,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    topic_reclassified,
    lag(topic_reclassified) OVER timeline AS previous_label,
    versions
FROM spells
WINDOW timeline AS (PARTITION BY repo_id ORDER BY valid_from)
