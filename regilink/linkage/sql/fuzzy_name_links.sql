-- uses: scored_candidates
SELECT siret, id_rna, max(score) AS score FROM scored_candidates WHERE score >= 0.85 GROUP BY ALL
