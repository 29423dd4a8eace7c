-- uses: exact_name_links, scored_candidates
WITH pairs AS (
    SELECT siret, id_rna, max(score) AS score
    FROM (
        SELECT siret, id_rna, score FROM scored_candidates WHERE score >= 0.8
        UNION ALL SELECT siret, id_rna, 2 FROM exact_name_links
    )
    GROUP BY ALL
)
SELECT threshold_percent, count(siret) AS links, count(*) FILTER (score < 2) AS fuzzy_only,
       count(DISTINCT siret) AS establishments, count(DISTINCT id_rna) AS associations
FROM (VALUES (80), (85), (90), (95)) thresholds (threshold_percent)
LEFT JOIN pairs ON score >= threshold_percent / 100
GROUP BY ALL
