-- uses: exact_name_links, fuzzy_name_links
SELECT siret, id_rna, 'exact' AS method, 1::DOUBLE AS score FROM exact_name_links
UNION ALL
SELECT siret, id_rna, 'fuzzy', score
FROM fuzzy_name_links ANTI JOIN exact_name_links USING (siret, id_rna)
