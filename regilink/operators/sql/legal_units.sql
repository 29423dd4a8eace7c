-- uses: normalize_establishments, link_registries
SELECT siren, count(DISTINCT siret) AS establishments,
       count(DISTINCT siret) FILTER (status = 'A') AS active,
       count(DISTINCT code_postal[:2]) AS departements,
       count(DISTINCT siret) FILTER (id_rna IS NOT NULL) AS linked,
       count(DISTINCT id_rna) AS associations
FROM normalize_establishments LEFT JOIN link_registries USING (siret)
WHERE siren IS NOT NULL
GROUP BY siren
