SELECT DISTINCT request_id, siret, coalesce(siret SIMILAR TO '[0-9]{14}', false) AS is_valid
FROM siret_requests
