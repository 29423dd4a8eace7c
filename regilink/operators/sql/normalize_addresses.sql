SELECT numero,
       upper(nom_voie).replace('AV ', 'AVENUE ').replace('ST ', 'SAINT ')
           .replace('BD ', 'BOULEVARD ') AS nom_voie_normalise,
       code_postal, upper(nom_commune) AS commune, lon AS longitude, lat AS latitude
FROM ban
WHERE code_postal IS NOT NULL AND nom_commune IS NOT NULL
