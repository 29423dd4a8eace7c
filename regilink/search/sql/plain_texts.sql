-- uses: text_tokens
SELECT text, list_distinct(tokens) AS words
FROM text_tokens
WHERE text IN (
        SELECT unnest([q] || regexp_split_to_array(q, ' (AND|OR|NOT) ')) FROM search_requests
    )
  AND len(tokens) > 0
  AND NOT regexp_matches(text, '["*^:()]')
  AND NOT list_has_any(string_split(text, ' '), ['AND', 'OR', 'NOT'])
