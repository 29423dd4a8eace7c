-- uses: link_registries
SELECT *, count(*) OVER (PARTITION BY siret) AS associations,
       count(DISTINCT siret[:9]) OVER (PARTITION BY id_rna) AS legal_units
FROM link_registries
QUALIFY associations > 1 OR legal_units > 1
