-- uses: normalize_establishments, normalize_addresses, text_tokens
WITH known AS (
    SELECT code_postal, commune, tokens, count(*) AS addresses
    FROM normalize_addresses JOIN text_tokens ON text = commune
    GROUP BY ALL
), usual AS (
    SELECT code_postal, first(commune ORDER BY addresses DESC, commune) AS usual_commune
    FROM known
    GROUP BY code_postal
)
SELECT code_postal, commune,
       if(usual_commune IS NULL, 'unknown_code', 'unknown_commune') AS problem,
       count(*) AS establishments, usual_commune
FROM normalize_establishments
JOIN text_tokens ON text = commune
ANTI JOIN known USING (code_postal, tokens)
LEFT JOIN usual USING (code_postal)
WHERE code_postal IS NOT NULL
GROUP BY ALL
