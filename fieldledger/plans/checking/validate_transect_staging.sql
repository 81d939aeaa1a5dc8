-- Every broken constraint of transect staging.
SELECT fid, verdict[1] AS rule, verdict[2] AS column_name
FROM (
    SELECT fid, unnest([
        ('required', 'transect', coalesce(transect, '') = ''),
        ('required', 'visit_date_min', visit_date_min IS NULL),
        ('too_long', 'tp', length(tp) > 50),
        ('too_long', 'cn', length(cn) > 50),
        ('too_long', 'vt', length(vt) > 50),
        ('shape', 'geom_local', geom_local IS NOT NULL AND (geom_local.type IS DISTINCT FROM 'LineString' OR NOT usable))
    ]) AS verdict
    FROM @transect_shapes
)
WHERE verdict[3]
