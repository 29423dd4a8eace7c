-- uses: plain_texts, name_words
WITH unknown AS (
    SELECT token, count(DISTINCT request_id) AS requests
    FROM (
        SELECT request_id, unnest(words) AS token FROM search_requests JOIN plain_texts ON text = q
    ) ANTI JOIN token_occurrences USING (token)
    GROUP BY token
), rough AS (
    -- levenshtein counts bytes, so it only narrows the pairs down here.
    SELECT unknown.token, word.token AS suggestion, documents,
           list_distinct(regexp_extract_all(unknown.token || word.token, '.')) AS alphabet
    FROM unknown JOIN name_words word
      ON levenshtein(unknown.token, word.token)
         <= 2 + strlen(unknown.token || word.token) - length(unknown.token || word.token)
), measured AS (
    SELECT *,
           [
               array_to_string(
                   [chr(list_position(alphabet, c)) FOR c IN regexp_extract_all(w, '.')], ''
               )
               FOR w IN [token, suggestion]
           ] AS one_byte_each,
           levenshtein(one_byte_each[1], one_byte_each[2])::INT AS distance
    FROM rough
)
SELECT token, requests, suggestion, distance
FROM unknown LEFT JOIN (FROM measured WHERE distance <= 2) USING (token)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, documents DESC, suggestion) = 1
