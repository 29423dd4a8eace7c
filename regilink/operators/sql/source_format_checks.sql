WITH checked (source, column_name, value, valid) AS (
    SELECT 'sirene', 'siret', siret, siret SIMILAR TO '[0-9]{14}' FROM sirene
    UNION ALL
    SELECT 'sirene', 'siren', siren, siren SIMILAR TO '[0-9]{9}' AND siren = siret[:9] FROM sirene
    UNION ALL
    SELECT 'sirene', 'etatadministratifetablissement', etatadministratifetablissement,
           etatadministratifetablissement IN ('A', 'F')
    FROM sirene
    UNION ALL
    SELECT 'sirene', 'codepostaletablissement', codepostaletablissement,
           codepostaletablissement SIMILAR TO '[0-9]{5}'
    FROM sirene
    UNION ALL
    SELECT 'rna', 'id', id, id SIMILAR TO 'W[0-9A-Z]{9}' FROM rna
    UNION ALL
    SELECT 'rna', 'adrs_codepostal', adrs_codepostal, adrs_codepostal SIMILAR TO '[0-9]{5}' FROM rna
    UNION ALL
    SELECT 'ban', 'code_postal', code_postal, code_postal SIMILAR TO '[0-9]{5}' FROM ban
    UNION ALL
    SELECT 'ban', 'lat', lat,
           lat SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND abs(try_cast(lat AS DOUBLE)) <= 90
    FROM ban
    UNION ALL
    SELECT 'ban', 'lon', lon,
           lon SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND abs(try_cast(lon AS DOUBLE)) <= 180
    FROM ban
)
SELECT source, column_name, count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (valid) AS valid_rows,
       count(value) FILTER (valid IS NOT TRUE) AS invalid_rows
FROM checked
GROUP BY ALL
