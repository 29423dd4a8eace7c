-- uses: item_occurrences
WITH searches AS (
    SELECT q, regexp_extract(q, '^ *(\w+) *: *("[^"]*"|[\pL\pN]+) *$', ['field', 'item']) AS part
    FROM search_requests
)
SELECT DISTINCT q, siret
FROM searches JOIN item_occurrences ON item = part.item AND field = part.field
