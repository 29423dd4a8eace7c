-- uses: match_keys
SELECT DISTINCT one.record_id AS siret, other.record_id AS id_rna
FROM match_keys one JOIN match_keys other USING (departement, name_clean)
WHERE one.source = 'sirene' AND other.source = 'rna' AND length(name_clean) >= 4
