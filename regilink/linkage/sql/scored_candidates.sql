-- uses: match_keys
SELECT one.record_id AS siret, other.record_id AS id_rna, code_postal,
       hash(one.name_clean, '|' || other.name_clean) AS name_pair,
       jaro_winkler_similarity(one.name_clean, other.name_clean) AS score
FROM match_keys one JOIN match_keys other USING (code_postal)
WHERE one.source = 'sirene' AND other.source = 'rna' AND one.name_clean <> other.name_clean
  AND least(length(one.name_clean), length(other.name_clean)) >= 5
