-- uses: token_occurrences
WITH prefixes AS (
    SELECT DISTINCT q, tokens[1] AS prefix
    FROM search_requests JOIN text_tokens ON text = regexp_extract(q, '^ *([\pL\pN]+)\* *$', 1)
)
SELECT DISTINCT q, siret
FROM prefixes JOIN token_occurrences ON token[1] = prefix[1] AND starts_with(token, prefix)
