WITH mentions AS (
    SELECT $terms_of_text AS words, unnest(words) AS word
    FROM (SELECT concat(name, ' ', description) AS text FROM staging_cleaned)
)
SELECT
    keyword,
    word,
    count(*) AS repos,
    count(*) FILTER (NOT list_contains(words, keyword)) AS only_inside_repos
FROM mentions
JOIN unnest(
    ['dbt', 'etl', 'elt', 'dag', 'spark', 'llm', 'gpt', 'llama', 'agent', 'codex', 'rag',
     'webui', 'mlops']
) k(keyword) ON contains(word, keyword)
GROUP BY keyword, word
