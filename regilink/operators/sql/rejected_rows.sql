SELECT source, record_id, [name FOR name IN nulls IF name IS NOT NULL] AS missing
FROM (
    SELECT 'sirene', siret, [if(siret IS NULL, 'siret', NULL)] FROM sirene
    UNION ALL
    SELECT 'rna', id,
           [if(id IS NULL, 'id', NULL), if(adrs_codepostal IS NULL, 'adrs_codepostal', NULL)]
    FROM rna
    UNION ALL
    SELECT 'ban', id,
           [if(code_postal IS NULL, 'code_postal', NULL),
            if(nom_commune IS NULL, 'nom_commune', NULL)]
    FROM ban
) checked (source, record_id, nulls)
WHERE list_count(nulls) > 0
