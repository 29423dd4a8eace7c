-- uses: link_registries
SELECT count(*) AS links FROM link_registries
