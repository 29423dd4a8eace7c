-- uses: normalize_establishments, last_updates
SELECT * FROM normalize_establishments ANTI JOIN last_updates USING (siret)
UNION ALL
SELECT siret, siren, status, enseigne, code_postal, commune FROM last_updates WHERE NOT deleted
