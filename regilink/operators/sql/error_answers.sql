-- uses: lookup_sirets, lookup_stats
SELECT 'siret' AS endpoint, request_id, if(outcome = 'INVALID FORMAT', 400, 404) AS status_code,
       outcome AS error,
       if(status_code = 400, 'Le siret doit contenir 14 chiffres.',
          'Le siret ' || siret || ' est inconnu.') AS message,
       if(status_code = 404, siret, NULL) AS input
FROM lookup_sirets WHERE outcome <> 'OK'
UNION ALL
SELECT 'stats', request_id, 404, outcome, 'Aucune donnee pour ce code postal.', NULL
FROM lookup_stats WHERE outcome <> 'OK'
