SELECT repo_id, $tracked_fingerprint AS fingerprint, s.fingerprint AS stored_fingerprint
FROM staging_cleaned s
