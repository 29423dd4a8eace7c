-- uses: plain_hits, link_registries
SELECT text AS q, postal_code[:2] AS departement, count(*) AS hits,
       count(*) FILTER (siret IN (SELECT siret FROM link_registries)) AS associations
FROM plain_hits JOIN tokenised_documents USING (document, siret)
WHERE text IN (SELECT q FROM search_requests)
GROUP BY ALL
