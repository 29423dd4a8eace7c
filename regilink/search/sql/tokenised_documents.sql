-- uses: normalize_establishments, text_tokens
SELECT row_number() OVER () AS document, siret, code_postal AS postal_code,
       name.tokens AS name_tokens, coalesce(code.tokens, []) AS postal_code_tokens
FROM normalize_establishments
JOIN text_tokens name ON name.text = enseigne
LEFT JOIN text_tokens code ON code.text = code_postal
