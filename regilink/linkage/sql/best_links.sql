-- uses: scored_links
SELECT *, count(*) OVER (PARTITION BY siret) AS candidates
FROM scored_links
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY round(score, 9) DESC, id_rna) = 1
