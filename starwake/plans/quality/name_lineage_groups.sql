WITH RECURSIVE holdings AS (
    SELECT repo_id, name FROM repo_history UNION SELECT repo_id, name FROM staging_cleaned
),
links AS (
    SELECT DISTINCT a.repo_id AS here, b.repo_id AS there
    FROM holdings a JOIN holdings b USING (name)
),
reachable AS (
    SELECT repo_id, repo_id AS reached FROM holdings
    UNION
    SELECT repo_id, there FROM reachable JOIN links ON here = reached
)
SELECT repo_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY repo_id
