SELECT id AS id_rna, upper(titre) AS nom_association, adrs_codepostal AS code_postal,
       upper(adrs_libcommune) AS commune
FROM rna
WHERE id IS NOT NULL AND adrs_codepostal IS NOT NULL
