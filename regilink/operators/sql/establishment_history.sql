-- uses: silver_updates
WITH instants AS (
    SELECT *, (deleted, siren, status, enseigne, code_postal, commune) AS state
    FROM silver_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY siret, changed_at)
), changes AS (
    SELECT * FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY siret ORDER BY changed_at)
)
SELECT siret, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY siret ORDER BY changed_at) AS valid_to,
       siren, status, enseigne, code_postal, commune
FROM changes
QUALIFY NOT deleted
