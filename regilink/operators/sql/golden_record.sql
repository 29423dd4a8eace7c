-- uses: linked_establishments, postal_coordinates
SELECT *, latitude IS NOT NULL AS is_ban_validated
FROM linked_establishments LEFT JOIN postal_coordinates USING (code_postal)
