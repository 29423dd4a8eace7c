WITH trimmed AS (
    SELECT DISTINCT request_id, action,
           regexp_replace(coalesce(text, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
           regexp_replace(coalesce(area, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS area,
           regexp_replace(text, '[\s\v\x85\pZ]', '', 'g') AS digits
    FROM raw_requests
)
SELECT request_id,
       CASE WHEN action = 'search' AND digits SIMILAR TO '[0-9]{14}' THEN 'siret'
            WHEN action = 'search' AND text <> '' THEN 'search'
            WHEN action = 'stats' AND length(area) = 5 THEN 'stats'
            ELSE 'rejected' END AS route,
       if(route = 'siret', digits, NULL) AS siret,
       if(route = 'search', text, NULL) AS q,
       if(route = 'search' AND length(area) NOT IN (0, 5), area, NULL) AS dept,
       if(route IN ('search', 'stats') AND length(area) = 5, area, NULL) AS postal_code
FROM trimmed
