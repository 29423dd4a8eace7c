-- uses: upsert_establishments, text_tokens
WITH documents AS (
    SELECT false AS is_after, enseigne, code_postal FROM normalize_establishments
    UNION ALL SELECT true, enseigne, code_postal FROM upsert_establishments
), fields AS (
    SELECT is_after, unnest(['name', 'postal_code']) AS field,
           unnest([enseigne, code_postal]) AS text
    FROM documents
    WHERE enseigne IS NOT NULL
)
SELECT token, field, count(*) FILTER (NOT is_after) AS documents_before,
       count(*) FILTER (is_after) AS documents_after
FROM (SELECT *, unnest(list_distinct(tokens)) AS token FROM fields JOIN text_tokens USING (text))
GROUP BY token, field
HAVING documents_before <> documents_after
