-- uses: normalize_addresses, usable_addresses
WITH drawn AS (
    SELECT * FROM usable_addresses
    QUALIFY row_number() OVER (
        PARTITION BY code_postal ORDER BY md5(latitude || ' ' || longitude)
    ) = 1
)
SELECT code_postal,
       coalesce(min(drawn.latitude), min(address.latitude)) AS latitude,
       coalesce(min(drawn.longitude), min(address.longitude)) AS longitude
FROM normalize_addresses address LEFT JOIN drawn USING (code_postal)
GROUP BY code_postal
