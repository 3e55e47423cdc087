-- A struct of both scores and the label, for the row of the enclosing query.
-- The factors are the weights of the classifier in use.
SELECT {
    de_score: de,
    ai_score: ai,
    topic_reclassified: CASE WHEN ai > de THEN 'AI' WHEN de >= 2 THEN 'DE' ELSE 'OTHER' END
}
FROM (
    SELECT
        3 * f.has_dbt + 2 * f.has_pipeline + 2 * f.has_orchestration + f.has_sql AS de,
        3 * f.has_llm + 2 * f.has_ai_frameworks + 2 * f.has_embeddings + 2 * f.has_ml_framework
            AS ai
    FROM (SELECT $keyword_flags AS f)
)
