-- uses: normalize_establishments, normalize_associations, cleaned_names
SELECT source, record_id, code_postal, code_postal[:2] AS departement, name, name_clean
FROM (
    SELECT 'sirene', siret, code_postal, enseigne FROM normalize_establishments
    UNION ALL
    SELECT 'rna', id_rna, code_postal, nom_association FROM normalize_associations
) records (source, record_id, code_postal, name)
JOIN cleaned_names USING (name)
WHERE code_postal IS NOT NULL
