-- uses: plain_hits
SELECT DISTINCT text AS q, siret FROM plain_hits WHERE text IN (SELECT q FROM search_requests)
