-- uses: link_registries, text_tokens
WITH words AS (
    SELECT DISTINCT source, record_id, departement, name, unnest(tokens) AS token
    FROM match_keys JOIN text_tokens ON text = name
), folded AS (
    SELECT source, record_id, departement, string_agg(token, ' ' ORDER BY token) AS folded_name
    FROM words ANTI JOIN stopwords ON token = lower(word)
    GROUP BY source, record_id, departement, name
), pairs AS (
    SELECT DISTINCT one.record_id AS siret, other.record_id AS id_rna
    FROM folded one JOIN folded other USING (departement, folded_name)
    WHERE one.source = 'sirene' AND other.source = 'rna' AND length(folded_name) >= 4
)
SELECT siret, id_rna, method IS NOT NULL AS already_linked
FROM pairs LEFT JOIN scored_links USING (siret, id_rna)
