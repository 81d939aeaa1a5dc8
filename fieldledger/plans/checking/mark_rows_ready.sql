-- Each draft's tick, and what blocks it.
SELECT fid, CASE WHEN blocker IS NULL THEN true ELSE import_valid END AS import_valid, blocker
FROM (
    SELECT fid, import_valid, CASE
        WHEN fid IN (SELECT fid FROM @validate_occurrence_staging) THEN 'constraint'
        WHEN coalesce(len(vertices), 0) = 0 THEN 'no_geometry'
        WHEN list_count(observers) = 0 AND coalesce(observers_txt, '') = '' THEN 'no_observer' END AS blocker
    FROM @sighting_shapes
    WHERE import_valid IS NOT TRUE AND date_import IS NULL
)
