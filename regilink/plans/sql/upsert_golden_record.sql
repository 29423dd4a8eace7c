-- uses: upsert_establishments, links_after_updates, postal_coordinates
SELECT siret, status, enseigne AS name, code_postal, commune AS city,
       (SELECT min(id_rna) FROM links_after_updates link WHERE link.siret = silver.siret) AS rna,
       latitude, longitude, latitude IS NOT NULL AS is_ban_validated
FROM upsert_establishments silver LEFT JOIN postal_coordinates USING (code_postal)
