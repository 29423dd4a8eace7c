-- uses: golden_record
SELECT siret, name, if(rna <> '', 'Association', 'Entreprise') AS kind,
       if(status = 'A', 'En activité', 'Cessée') AS status_label,
       if(rna <> '', rna, 'Non applicable') AS rna_label,
       concat_ws(' ', code_postal, city) AS place,
       array_to_string([
           if(regexp_full_match(axis, '-?[0-9]+(\.[0-9]+)?'),
              try_cast(axis AS DECIMAL(38, 4))::VARCHAR, 'N/A')
           FOR axis IN [latitude, longitude]
       ], ' / ') AS gps
FROM golden_record
