-- The visits that all accepted transect rows form, without their generated ids.
SELECT min(fid) AS visit_fid, min(min(fid)) OVER (PARTITION BY transect, geom_local) AS site_fid, transect, visit_date_min,
    id_role AS id_digitiser, count(*) AS n_observations, arg_max(tp, fid) AS tp, arg_max(cn, fid) AS cn, arg_max(vt, fid) AS vt
FROM @transect_people ANTI JOIN @validate_transect_staging USING (fid)
GROUP BY transect, geom_local, visit_date_min, id_role
