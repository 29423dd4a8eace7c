-- uses: tokenised_documents
SELECT *, unnest(field_tokens) AS token, (generate_subscripts(field_tokens, 1) - 1)::INT AS pos
FROM (
    SELECT document, siret, 'name' AS field, name_tokens AS field_tokens FROM tokenised_documents
    UNION ALL
    SELECT document, siret, 'postal_code', postal_code_tokens FROM tokenised_documents
)
