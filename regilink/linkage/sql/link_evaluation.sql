-- uses: labelled_pairs, link_registries
WITH predictions (rule, siret, id_rna, predicted) AS (
    SELECT 'exact', siret, id_rna, true FROM exact_name_links
    UNION ALL SELECT 'fuzzy', siret, id_rna, true FROM fuzzy_name_links
    UNION ALL SELECT 'all', siret, id_rna, true FROM link_registries
)
SELECT rule, count(predicted) FILTER (label) AS true_pos,
       count(predicted) FILTER (NOT label) AS false_pos,
       count(*) FILTER (label AND predicted IS NULL) AS false_neg,
       count(*) FILTER (NOT label AND predicted IS NULL) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision,
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (VALUES ('exact'), ('fuzzy'), ('all')) rules (rule)
LEFT JOIN labelled_pairs ON true
LEFT JOIN predictions USING (rule, siret, id_rna)
GROUP BY rule
