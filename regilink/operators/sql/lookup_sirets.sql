-- uses: answered_sirets
SELECT request_id, siret, outcome, name AS nom_raison_sociale, NULL::VARCHAR AS enseigne, status,
       nullif(rna, '') AS id_rna, code_postal, city AS commune, latitude, longitude,
       is_ban_validated
FROM answered_sirets
