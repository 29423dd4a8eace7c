-- uses: silver_updates
SELECT request_id, request.siret,
       CASE WHEN deleted THEN 'deleted'
            WHEN NOT deleted THEN 'updated'
            WHEN request.siret IN (SELECT siret FROM sirene) THEN 'snapshot'
            ELSE 'unknown' END AS state,
       update_id, status, enseigne, code_postal
FROM siret_requests request
LEFT JOIN silver_updates change ON change.siret = request.siret AND changed_at <= requested_at
WHERE regexp_full_match(request.siret, '[0-9]{14}')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, update_id DESC) = 1
