-- uses: token_occurrences
SELECT text AS item, document, siret, field, pos AS first_pos, pos + len(tokens) - 1 AS last_pos
FROM text_tokens JOIN token_occurrences ON token = tokens[1]
WHERE text IN (SELECT unnest(regexp_extract_all(q, '"[^"]*"|[\pL\pN]+')) FROM search_requests)
  AND field_tokens[pos + 1:pos + len(tokens)] = tokens
