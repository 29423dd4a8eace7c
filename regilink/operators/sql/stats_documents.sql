-- uses: postal_stats
SELECT code_postal AS zone, total_entites,
       struct_pack(associations, entreprises_pures) AS repartition
FROM postal_stats
