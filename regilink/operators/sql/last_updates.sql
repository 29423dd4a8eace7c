-- uses: silver_updates
SELECT * FROM silver_updates
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY changed_at DESC, update_id DESC) = 1
