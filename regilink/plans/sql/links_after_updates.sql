-- uses: link_registries, last_updates, update_links
SELECT siret, id_rna FROM link_registries ANTI JOIN last_updates USING (siret)
UNION ALL
SELECT siret, id_rna FROM update_links SEMI JOIN last_updates USING (update_id)
