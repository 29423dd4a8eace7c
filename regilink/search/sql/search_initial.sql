-- uses: item_occurrences
SELECT DISTINCT q, siret
FROM search_requests
JOIN item_occurrences ON item = regexp_extract(q, '^ *\^("[^"]*"|[\pL\pN]+) *$', 1)
WHERE first_pos = 0
