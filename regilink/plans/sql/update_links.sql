-- uses: silver_updates, match_keys
SELECT update_id, record_id AS id_rna, siret,
       min(if(own.name_clean = other.name_clean, 'exact', 'fuzzy')) AS method
FROM silver_updates change
JOIN cleaned_names own ON own.name = enseigne
JOIN match_keys other ON source = 'rna' AND departement = change.code_postal[:2]
WHERE if(
    own.name_clean = other.name_clean,
    length(own.name_clean) >= 4,
    change.code_postal = other.code_postal
        AND least(length(own.name_clean), length(other.name_clean)) >= 5
        AND jaro_winkler_similarity(own.name_clean, other.name_clean) >= 0.85
)
GROUP BY ALL
