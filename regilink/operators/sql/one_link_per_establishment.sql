-- uses: link_registries
SELECT siret, min(id_rna) AS rna FROM link_registries GROUP BY siret
