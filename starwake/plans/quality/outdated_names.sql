SELECT
    repo_id,
    h.name AS stored_name,
    s.name AS staged_name,
    h.loaded_at AS stored_since,
    h.fingerprint = s.fingerprint AS stays_outdated
FROM staging_cleaned s
JOIN $current_rows h USING (repo_id)
WHERE s.loaded_at > h.loaded_at AND s.name IS DISTINCT FROM h.name
