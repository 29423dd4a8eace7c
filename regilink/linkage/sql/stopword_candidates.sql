-- uses: match_keys, text_tokens
SELECT source, token, count(*) AS names, count(*) / total AS share,
       count(DISTINCT departement) AS departements,
       token IN (SELECT lower(word) FROM stopwords) AS is_stopword
FROM (
    SELECT source, departement, count(*) OVER (PARTITION BY source) AS total,
           unnest(list_distinct(tokens)) AS token
    FROM match_keys JOIN text_tokens ON text = name
)
GROUP BY source, token, total
HAVING 200 * count(*) >= total
