-- uses: establishment_addresses, normalize_addresses
WITH known AS (
    SELECT DISTINCT code_postal, nom_voie_normalise AS street FROM normalize_addresses
), unknown AS (
    SELECT code_postal, street, count(*) AS establishments
    FROM establishment_addresses ANTI JOIN known USING (code_postal, street)
    WHERE code_postal IS NOT NULL AND street IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT code_postal, unknown.street, known.street AS matched_street,
           jaro_winkler_similarity(unknown.street, known.street) AS score
    FROM unknown JOIN known USING (code_postal)
    WHERE score >= 0.85
)
SELECT * FROM unknown LEFT JOIN scored USING (code_postal, street)
QUALIFY row_number() OVER (
    PARTITION BY code_postal, street ORDER BY round(score, 9) DESC, matched_street
) = 1
