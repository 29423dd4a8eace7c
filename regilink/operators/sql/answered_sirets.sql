-- uses: golden_record
WITH first_rows AS (
    SELECT * FROM golden_record
    WHERE regexp_full_match(siret, '[0-9]{14}')
    QUALIFY row_number() OVER (
        PARTITION BY siret
        ORDER BY status NULLS FIRST, name NULLS FIRST, code_postal NULLS FIRST, city NULLS FIRST
    ) = 1
)
SELECT *,
       CASE WHEN is_ban_validated IS NOT NULL THEN 'OK'
            WHEN regexp_full_match(siret, '[0-9]{14}') THEN 'SIRET NOT FOUND'
            ELSE 'INVALID FORMAT' END AS outcome
FROM (SELECT DISTINCT * FROM siret_requests) LEFT JOIN first_rows USING (siret)
