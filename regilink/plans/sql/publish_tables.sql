-- uses: link_registries, golden_record, links_after_updates, upsert_golden_record
WITH links AS (
    SELECT 1 AS edition, * FROM link_registries UNION ALL SELECT 2, * FROM links_after_updates
), golden AS (
    SELECT 1 AS edition, * FROM golden_record UNION ALL SELECT 2, * FROM upsert_golden_record
)
SELECT edition, 'rna_sirene_mapping' AS product, ['siret', 'id_rna'] AS column_names,
       count(*) AS row_count, count(DISTINCT siret) AS distinct_keys,
       count(DISTINCT id_rna) AS associations
FROM links GROUP BY edition
UNION ALL
SELECT edition, 'golden_record',
       ['siret', 'status', 'name', 'code_postal', 'city', 'rna', 'latitude', 'longitude',
        'is_ban_validated'],
       count(*), count(DISTINCT siret), count(rna)
FROM golden GROUP BY edition
UNION ALL
SELECT edition, 'stats_view', ['code_postal', 'total_entites', 'associations', 'entreprises_pures'],
       count(DISTINCT [code_postal]), count(DISTINCT code_postal), count(rna)
FROM golden GROUP BY edition
