-- Per dataset, rule and column, the sightings that break it.
SELECT id_dataset, rule, column_name, count(*) AS n_rows, min(fid) AS first_fid, max(fid) AS last_fid
FROM @validate_occurrence_staging JOIN occurrence_staging USING (fid)
GROUP BY ALL
