-- uses: match_keys
SELECT a.record_id AS id_a, b.record_id AS id_b,
       max(jaro_winkler_similarity(a.name_clean, b.name_clean)) AS score
FROM match_keys a JOIN match_keys b USING (source, departement)
WHERE source = 'rna' AND a.record_id < b.record_id
  AND if(
      a.name_clean = b.name_clean,
      length(a.name_clean) >= 4,
      a.code_postal = b.code_postal AND least(length(a.name_clean), length(b.name_clean)) >= 5
  )
GROUP BY ALL
HAVING score >= 0.85
