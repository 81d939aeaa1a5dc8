-- The terms on rows not yet imported that are inactive or suit other taxa.
SELECT fid, column_name, id_nomenclature, CASE WHEN active THEN 'out_of_scope' ELSE 'inactive' END AS problem
FROM @term_cells
JOIN occurrence_staging AS sighting USING (fid)
JOIN terms USING (id_nomenclature)
LEFT JOIN taxa ON taxa.cd_nom = sighting.cd_nom
WHERE date_import IS NULL AND (active IS NOT TRUE OR taxa.cd_nom IS NOT NULL AND len(scopes) > 0 AND len([
    scope FOR scope IN scopes
    IF coalesce(scope.regne, 'all') IN ('all', taxa.regne)
        AND coalesce(scope.group2_inpn, 'all') IN ('all', taxa.group2_inpn)
        AND coalesce(scope.group3_inpn, 'all') IN ('all', taxa.group3_inpn)
]) = 0)
