WITH observed AS (
    SELECT
        o.repo_id,
        o.stars,
        o.stars - first_value(o.stars) OVER (PARTITION BY o.repo_id ORDER BY run_ts) AS gain,
        CASE WHEN json_type(body, '$.owner.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.owner.id' AS BIGINT) END AS owner_id
    FROM $dedupe_observations o
    JOIN $judged_hits j USING (run_ts, seq)
    WHERE o.stars IS NOT NULL
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY o.repo_id)
)
SELECT
    owner_id,
    count(*) AS repos,
    sum(stars)::BIGINT AS total_stars,
    sum(gain)::BIGINT AS star_gain,
    first(repo_id ORDER BY gain DESC, repo_id) AS top_repo_id,
    row_number() OVER (ORDER BY sum(gain) DESC, owner_id) AS place
FROM observed
WHERE owner_id IS NOT NULL
GROUP BY owner_id
