-- uses: golden_record
SELECT ['postal_code', 'departement', NULL, 'country'][grouping(dept, code_postal) + 1] AS level,
       coalesce(code_postal, dept) AS area,
       count(*) AS total_entites, count(rna) AS associations,
       count(*) FILTER (rna IS NULL) AS entreprises_pures,
       count(*) FILTER (status = 'A') AS active, count(*) FILTER (is_ban_validated) AS validated
FROM (SELECT *, code_postal[:2] AS dept FROM golden_record)
GROUP BY ROLLUP (dept, code_postal)
