-- uses: token_occurrences
SELECT token, count(DISTINCT document) AS documents
FROM token_occurrences
WHERE field = 'name'
GROUP BY token
