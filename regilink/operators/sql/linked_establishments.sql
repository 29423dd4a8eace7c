-- uses: normalize_establishments, link_registries
SELECT siret, status, enseigne AS name, code_postal, commune AS city,
       (SELECT min(id_rna) FROM link_registries link WHERE link.siret = silver.siret) AS rna
FROM normalize_establishments silver
