-- uses: plain_hits
WITH frequencies AS (
    SELECT token, document, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM token_occurrences
    GROUP BY token, document
), lengths AS (
    SELECT document, postal_code, count(*) OVER () AS total,
           len(name_tokens || postal_code_tokens)
               / avg(len(name_tokens || postal_code_tokens)) OVER () AS relative_length
    FROM tokenised_documents
), scores AS (
    SELECT text, siret, postal_code AS code,
           sum(
               if(2 * n < total, ln((total - n + 0.5) / (n + 0.5)), 0.000001) * f * 2.2
               / (f + 1.2 * (0.25 + 0.75 * relative_length))
           ) AS score
    FROM plain_hits
    JOIN (SELECT text, unnest(words) AS token FROM plain_texts) USING (text)
    JOIN frequencies USING (token, document)
    JOIN lengths USING (document)
    GROUP BY text, document, siret, postal_code
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(max(score), 9) DESC, siret)::INT
           AS rank,
       siret, max(score) AS score
FROM search_requests JOIN scores ON text = q
WHERE CASE WHEN dept <> '' THEN starts_with(code, dept)
           WHEN postal_code <> '' THEN code = postal_code
           ELSE true END
GROUP BY request_id, siret
QUALIFY rank <= 10
