SELECT repo_id, run_ts, p.name, h.stars AS base_stars, p.stars, p.stars - h.stars AS star_gain
FROM $parse_raw p
JOIN $current_rows h USING (repo_id)
WHERE run_ts > h.loaded_at AND star_gain >= 10 AND star_gain::HUGEINT * 10 >= h.stars
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY run_ts, seq) = 1
