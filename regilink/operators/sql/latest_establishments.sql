SELECT siret, siren, etatadministratifetablissement AS status,
       coalesce(enseigne1etablissement, denominationusuelleetablissement) AS enseigne,
       codepostaletablissement AS code_postal, upper(libellecommuneetablissement) AS commune,
       datederniertraitementetablissement AS processed_at,
       count(*) OVER (PARTITION BY siret) AS row_count
FROM sirene
WHERE siret IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY siret
    ORDER BY processed_at DESC NULLS LAST, siren NULLS FIRST, status NULLS FIRST,
             enseigne NULLS FIRST, code_postal NULLS FIRST, commune NULLS FIRST
) = 1
