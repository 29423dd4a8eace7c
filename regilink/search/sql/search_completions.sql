-- uses: name_words
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY documents DESC, token)::INT AS rank,
       token, documents
FROM (
    SELECT *, unnest([token[:n] FOR n IN generate_series(2, length(token))]) AS prefix
    FROM name_words
)
QUALIFY rank <= 10
