SELECT repo_id, name, description, language, stars, topic, fingerprint, run_ts AS loaded_at
FROM $dedupe_observations
QUALIFY run_ts = max(run_ts) OVER ()
