-- uses: scored_candidates
WITH sizes AS (
    SELECT code_postal, count(*) FILTER (source = 'sirene') AS establishments,
           count(*) FILTER (source = 'rna') AS associations
    FROM match_keys
    WHERE length(name_clean) >= 5
    GROUP BY ALL
    HAVING establishments > 0 AND associations > 0
)
SELECT code_postal, establishments, associations, count(score) AS row_pairs,
       count(DISTINCT name_pair) AS name_pairs,
       count(score) / nullif(sum(count(score)) OVER (), 0) AS share
FROM sizes LEFT JOIN scored_candidates USING (code_postal)
GROUP BY code_postal, establishments, associations
