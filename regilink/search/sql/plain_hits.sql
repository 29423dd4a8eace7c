-- uses: plain_texts, token_occurrences
SELECT text, document, siret
FROM (SELECT text, len(words) AS wanted, unnest(words) AS token FROM plain_texts)
JOIN token_occurrences USING (token)
GROUP BY text, document, siret, wanted
HAVING count(DISTINCT token) = wanted
