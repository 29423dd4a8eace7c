-- uses: postal_stats
SELECT DISTINCT request_id, if(code_postal IS NULL, 'Not Found', 'OK') AS outcome,
       code_postal AS zone, total_entites,
       if(code_postal IS NULL, NULL, struct_pack(associations, entreprises_pures)) AS repartition
FROM stats_requests LEFT JOIN postal_stats ON code_postal = postal_code
