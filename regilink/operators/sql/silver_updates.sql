SELECT DISTINCT siret, update_id, changed_at, op = 'D' AS deleted,
       if(op = 'D', NULL, siren) AS siren,
       if(op = 'D', NULL, etatadministratifetablissement) AS status,
       if(op = 'D', NULL, coalesce(enseigne1etablissement, denominationusuelleetablissement))
           AS enseigne,
       if(op = 'D', NULL, codepostaletablissement) AS code_postal,
       if(op = 'D', NULL, upper(libellecommuneetablissement)) AS commune
FROM sirene_updates
WHERE siret IS NOT NULL
