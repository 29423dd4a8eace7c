-- uses: link_registries
WITH unlinked AS (
    SELECT id AS id_rna FROM rna WHERE id IS NOT NULL EXCEPT SELECT id_rna FROM link_registries
), nearest AS (
    SELECT * FROM scored_candidates SEMI JOIN unlinked USING (id_rna)
    QUALIFY row_number() OVER (PARTITION BY id_rna ORDER BY round(score, 9) DESC, siret) = 1
)
SELECT id_rna,
       CASE WHEN id_rna NOT IN (SELECT id_rna FROM normalize_associations) THEN 'no_postal_code'
            WHEN id_rna NOT IN (SELECT record_id FROM match_keys WHERE source = 'rna')
                THEN 'no_name'
            WHEN score IS NULL THEN 'no_candidate'
            ELSE 'below_threshold' END AS reason,
       siret AS nearest_siret, score AS best_score
FROM unlinked LEFT JOIN nearest USING (id_rna)
