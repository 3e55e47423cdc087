SELECT * FROM staging_cleaned
