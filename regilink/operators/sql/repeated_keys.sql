WITH whole (source, record_id, record) AS (
    SELECT 'sirene', siret, to_json(sirene) FROM sirene
    UNION ALL SELECT 'rna', id, to_json(rna) FROM rna
    UNION ALL SELECT 'ban', id, to_json(ban) FROM ban
), grouped AS (
    SELECT source, record_id, count(*) AS row_count, list(DISTINCT record) AS records
    FROM whole
    WHERE record_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT source, record_id, row_count, len(records) AS versions,
       [
           name FOR name IN json_keys(records[1])
           IF list_unique([[record ->> name] FOR record IN records]) > 1
       ] AS differing
FROM grouped
