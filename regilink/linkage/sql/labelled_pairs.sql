SELECT siret, id_rna, is_match AS label
FROM link_reviews
WHERE is_match IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY siret, id_rna ORDER BY reviewed_at DESC, review_id DESC) = 1
