-- uses: token_occurrences
SELECT token, siret, field, pos FROM token_occurrences
