-- uses: scored_links
SELECT siret, id_rna FROM scored_links
