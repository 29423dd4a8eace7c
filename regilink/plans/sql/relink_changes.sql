-- uses: links_after_updates
SELECT *, 'added' AS change FROM (FROM links_after_updates EXCEPT FROM link_registries)
UNION ALL
SELECT *, 'removed' FROM (FROM link_registries EXCEPT FROM links_after_updates)
