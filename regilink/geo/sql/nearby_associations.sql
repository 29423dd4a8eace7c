-- uses: geocode_establishments, link_registries
WITH sites AS (
    SELECT siret, radians(latitude) AS north, radians(longitude) AS east
    FROM geocode_establishments
    WHERE level = 'number'
    QUALIFY row_number() OVER (PARTITION BY siret ORDER BY latitude, longitude) = 1
), near AS (
    SELECT site.siret,
           2 * 6371000 * asin(sqrt(
               sin((site.north - other.north) / 2) ^ 2
               + cos(site.north) * cos(other.north) * sin((site.east - other.east) / 2) ^ 2
           )) AS metres
    FROM sites site
    JOIN (FROM sites SEMI JOIN link_registries USING (siret)) other
      ON other.north BETWEEN site.north - 0.0001 AND site.north + 0.0001
    WHERE other.siret <> site.siret AND metres <= 500
)
SELECT siret, count(metres) AS neighbours, round(min(metres))::INT AS nearest_metres
FROM sites LEFT JOIN near USING (siret)
GROUP BY siret
