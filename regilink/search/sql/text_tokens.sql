-- Every text that some query tokenises, with its tokens.
WITH texts (text) AS (
    SELECT unnest([enseigne1etablissement, denominationusuelleetablissement,
                   codepostaletablissement, upper(libellecommuneetablissement)])
    FROM (FROM sirene UNION ALL BY NAME FROM sirene_updates)
    UNION SELECT upper(titre) FROM rna
    UNION SELECT upper(nom_commune) FROM ban
    UNION
    SELECT unnest([q] || regexp_split_to_array(q, ' (AND|OR|NOT) ')
                      || regexp_extract_all(q, '"[^"]*"|[\pL\pN]+'))
    FROM search_requests
), folded AS (
    SELECT text,
           array_to_string([
               if(regexp_matches(letter, '\p{Latin}'), strip_accents(letter), letter)
               FOR letter IN regexp_extract_all(lower(text), '\PM')
           ], '') AS plain
    FROM texts
    WHERE text IS NOT NULL
)
SELECT text, regexp_extract_all(coalesce(plain, ''), '[\pL\pN\p{Co}]+') AS tokens FROM folded
