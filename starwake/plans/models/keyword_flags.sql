-- A struct of the eight signals, from name, description and language of the enclosing query.
-- The patterns are the keyword lists of the classifier in use.
SELECT {
    has_dbt: contains(text, 'dbt')::INT,
    has_pipeline: (
        regexp_matches(
            text,
            'pipeline|etl|elt|ingestion|data engineer|orchestration|data stack|data quality|'
            || 'warehousing|analytics database|workflow engine|business intelligence|compare tables'
        )
        OR contains(lower(coalesce(name, '')), 'data-engineering')
    )::INT,
    has_orchestration: regexp_matches(text, 'airflow|prefect|dag')::INT,
    has_sql: (
        regexp_matches(text, 'spark|bigquery|warehouse') OR language IS NOT DISTINCT FROM 'SQL'
    )::INT,
    has_llm: regexp_matches(text, 'llm|gpt|transformer')::INT,
    has_ai_frameworks: regexp_matches(
        text, 'langchain|llama|huggingface|autogpt|ollama|webui|agent|claude|codex'
    )::INT,
    has_embeddings: regexp_matches(text, 'embedding|vector|rag')::INT,
    has_ml_framework: regexp_matches(
        text,
        'machine learning|deep learning|neural|tensorflow|pytorch|scikit|automl|mlops|ai-driven|'
        || 'scrape|jupyterlab'
    )::INT
}
FROM (SELECT lower(concat(name, ' ', description)) AS text)
