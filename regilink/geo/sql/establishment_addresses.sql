SELECT siret, codepostaletablissement AS code_postal, numerovoieetablissement AS numero,
       upper(coalesce(typevoieetablissement || ' ', '') || libellevoieetablissement)
           .replace('AV ', 'AVENUE ').replace('ST ', 'SAINT ').replace('BD ', 'BOULEVARD ')
           AS street
FROM sirene
WHERE siret IS NOT NULL
