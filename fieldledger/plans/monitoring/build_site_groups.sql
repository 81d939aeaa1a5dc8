-- One numbered site group per name prefix.
SELECT min(fid) AS group_fid, row_number() OVER (ORDER BY min(fid)) AS id_sites_group,
    string_split(transect, '_')[1] AS sites_group_name,
    (SELECT min(entry_id) FROM registers WHERE kind = 'module' AND label = 'sterf') AS id_module,
    count(DISTINCT transect) AS n_transects, count(*) AS n_rows
FROM transect_staging
GROUP BY sites_group_name
