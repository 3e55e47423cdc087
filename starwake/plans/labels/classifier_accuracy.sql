WITH cases AS (SELECT * FROM $repo_classification c JOIN $verdicts v USING (repo_id)),
counts AS (
    SELECT
        label,
        (SELECT count(*) FROM cases WHERE verdict = label) AS reviewed,
        (SELECT count(*) FROM cases WHERE topic_reclassified = label) AS predicted,
        (SELECT count(*) FROM cases WHERE verdict = label AND topic_reclassified = label) AS correct
    FROM (VALUES ('DE'), ('AI'), ('OTHER')) l(label)
)
SELECT
    *,
    100 * correct / nullif(predicted, 0) AS precision_pct,
    100 * correct / nullif(reviewed, 0) AS recall_pct,
    100 * sum(correct) OVER () / nullif(sum(reviewed) OVER (), 0) AS accuracy_pct
FROM counts
