SELECT siret, siren, etatadministratifetablissement AS status,
       coalesce(enseigne1etablissement, denominationusuelleetablissement) AS enseigne,
       codepostaletablissement AS code_postal, upper(libellecommuneetablissement) AS commune
FROM sirene
WHERE siret IS NOT NULL
