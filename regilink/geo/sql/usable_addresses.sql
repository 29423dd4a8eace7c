-- uses: normalize_addresses
SELECT *, try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
FROM normalize_addresses
WHERE regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
  AND abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0)
