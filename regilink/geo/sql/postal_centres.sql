-- uses: usable_addresses
WITH centred AS (
    SELECT code_postal, north, east,
           median(north) OVER (PARTITION BY code_postal) AS latitude,
           median(east) OVER (PARTITION BY code_postal) AS longitude
    FROM usable_addresses
)
SELECT code_postal, addresses, count(north) AS usable, latitude, longitude,
       count(*) FILTER (
           2 * 6371 * asin(sqrt(
               sin(radians(north - latitude) / 2) ^ 2 + cos(radians(north)) * cos(radians(latitude))
               * sin(radians(east - longitude) / 2) ^ 2
           )) > 20
       ) AS outliers
FROM (SELECT code_postal, count(*) AS addresses FROM normalize_addresses GROUP BY ALL)
LEFT JOIN centred USING (code_postal)
GROUP BY code_postal, addresses, latitude, longitude
