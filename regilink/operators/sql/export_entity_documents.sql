-- uses: golden_record
SELECT {siret: siret, nom_raison_sociale: name, enseigne: NULL::VARCHAR, status: status}
           AS identity,
       {id_rna: nullif(rna, '')} AS asso_id,
       {code_postal: code_postal, commune: city, latitude: latitude, longitude: longitude,
        is_ban_validated: is_ban_validated} AS location
FROM golden_record
