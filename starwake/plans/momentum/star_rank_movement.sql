WITH ranks AS (
    SELECT
        side,
        repo_id,
        arg_max(stars, start_date) AS stars_then,
        rank() OVER (PARTITION BY side ORDER BY arg_max(stars, start_date) DESC) AS rank_then
    FROM (VALUES ('start', TIMESTAMP '2024-04-01'), ('end', TIMESTAMP '2024-05-01')) t(side, moment)
    JOIN repo_history ON start_date <= moment
    WHERE stars IS NOT NULL
    GROUP BY side, repo_id
)
SELECT
    e.repo_id,
    s.stars_then AS start_stars,
    s.rank_then AS start_rank,
    e.stars_then AS end_stars,
    e.rank_then AS end_rank,
    s.rank_then - e.rank_then AS places_gained
FROM ranks e
LEFT JOIN ranks s ON s.repo_id = e.repo_id AND s.side = 'start'
WHERE e.side = 'end'
