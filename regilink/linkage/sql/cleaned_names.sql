-- Every name in the snapshots and in the change feed, with its cleaned form.
-- uses: stopwords
WITH names (name) AS (
    SELECT unnest([enseigne1etablissement, denominationusuelleetablissement]) FROM sirene
    UNION
    SELECT unnest([enseigne1etablissement, denominationusuelleetablissement]) FROM sirene_updates
    UNION
    SELECT upper(titre) FROM rna
), pieces AS (
    SELECT name, regexp_extract_all(upper(name), '\w+|\W+') AS pieces,
           (SELECT list(word) FROM stopwords) AS dropped
    FROM names
    WHERE name IS NOT NULL
)
SELECT name,
       regexp_replace(
           coalesce(array_to_string([p FOR p IN pieces IF NOT list_contains(dropped, p)], ''), ''),
           '^\p{Zs}+|\p{Zs}+$', '', 'g'
       ) AS name_clean
FROM pieces
