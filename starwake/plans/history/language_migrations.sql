WITH moves AS (
    SELECT
        repo_id,
        stars,
        lag(language) OVER (PARTITION BY repo_id ORDER BY start_date) AS from_language,
        language AS to_language
    FROM repo_history
    WHERE language IS NOT NULL
    QUALIFY from_language <> to_language
)
SELECT
    from_language,
    to_language,
    count(*) AS moves,
    count(DISTINCT repo_id) AS repos,
    coalesce(sum(stars), 0)::BIGINT AS stars_moved,
    count(*) - (
        SELECT count(*) FROM moves back
        WHERE back.from_language = m.to_language AND back.to_language = m.from_language
    ) AS net_moves
FROM moves m
GROUP BY from_language, to_language
