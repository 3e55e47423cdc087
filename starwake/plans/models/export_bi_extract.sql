WITH compared AS (
    SELECT
        *,
        $keyword_label.topic_reclassified AS topic_reclassified,
        [name, description, language, topic] IS DISTINCT FROM
            lag([name, description, language, topic]) OVER timeline AS opens
    FROM repo_history
    WINDOW timeline AS (PARTITION BY repo_id ORDER BY start_date)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY repo_id ORDER BY start_date)::INT AS profile_no
    FROM compared
),
profiles AS (
    SELECT
        repo_id,
        profile_no,
        min(start_date) AS valid_from,
        lead(min(start_date)) OVER (PARTITION BY repo_id ORDER BY profile_no) AS valid_to
    FROM numbered
    GROUP BY repo_id, profile_no
)
SELECT
    repo_id, start_date, stars, profile_no, name, description, language, topic, topic_reclassified,
    valid_from, valid_to
FROM numbered
JOIN profiles USING (repo_id, profile_no)
