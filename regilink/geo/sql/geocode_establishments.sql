-- uses: establishment_addresses, usable_addresses
WITH places AS MATERIALIZED (
    SELECT code_postal, nom_voie_normalise AS street, numero,
           {
               level: ['number', 'street', NULL, 'postal_code'][
                   grouping(nom_voie_normalise, numero) + 1
               ],
               addresses: count(*), latitude: median(north), longitude: median(east)
           } AS point
    FROM usable_addresses
    GROUP BY code_postal, ROLLUP (nom_voie_normalise, numero)
)
SELECT siret, wanted.street,
       unnest(coalesce(
           house.point, road.point, area.point,
           {level: 'none', addresses: 0, latitude: NULL, longitude: NULL}
       ))
FROM establishment_addresses wanted
LEFT JOIN places house ON house.point.level = 'number' AND house.code_postal = wanted.code_postal
    AND house.street = wanted.street AND house.numero = wanted.numero
LEFT JOIN places road ON road.point.level = 'street' AND road.code_postal = wanted.code_postal
    AND road.street = wanted.street
LEFT JOIN places area ON area.point.level = 'postal_code' AND area.code_postal = wanted.code_postal
