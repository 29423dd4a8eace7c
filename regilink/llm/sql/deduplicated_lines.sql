WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, e' \t\r') AS bare
    FROM documents, unnest(string_split(text, e'\n')) WITH ORDINALITY AS split(line, place)
), judged AS (
    SELECT *, bare <> ''
        AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5
        AND row_number() OVER (PARTITION BY bare ORDER BY doc_id, place) > 1 AS removed
    FROM lines
)
SELECT doc_id, coalesce(string_agg(line, e'\n' ORDER BY place) FILTER (NOT removed), '') AS text,
    count(*)::INT AS n_lines, count_if(removed)::INT AS n_removed
FROM judged GROUP BY doc_id
UNION ALL SELECT doc_id, NULL, 0, 0 FROM documents WHERE text IS NULL
