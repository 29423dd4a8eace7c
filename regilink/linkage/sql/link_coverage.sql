-- uses: scored_links
WITH ids (source, record_id, departement) AS (
    SELECT 'sirene', siret, code_postal[:2] FROM normalize_establishments
    UNION SELECT 'rna', id_rna, code_postal[:2] FROM normalize_associations
), best (source, record_id, method) AS (
    SELECT 'sirene', siret, min(method) FROM scored_links GROUP BY siret
    UNION ALL SELECT 'rna', id_rna, min(method) FROM scored_links GROUP BY id_rna
), lengths AS (
    SELECT source, record_id, max(length(name_clean)) AS longest FROM match_keys GROUP BY ALL
)
SELECT source, departement, count(*) AS records, count(*) FILTER (longest >= 4) AS matchable,
       count(*) FILTER (method = 'exact') AS linked_exact,
       count(*) FILTER (method = 'fuzzy') AS linked_fuzzy_only,
       (linked_exact + linked_fuzzy_only) / records AS link_rate
FROM ids LEFT JOIN best USING (source, record_id) LEFT JOIN lengths USING (source, record_id)
GROUP BY source, departement
