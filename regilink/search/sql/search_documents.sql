-- uses: linked_establishments
SELECT siret, name, code_postal AS postal_code, city, rna IS NOT NULL AS is_association
FROM linked_establishments
WHERE name IS NOT NULL
