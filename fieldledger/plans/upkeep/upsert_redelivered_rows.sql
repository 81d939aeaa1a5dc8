-- The current version of each source record.
SELECT fid, source_import, id_import, date_maj, cd_nom, count_min, count_max,
    count(*) OVER record AS n_versions, count(date_import) OVER record > 0 AS already_imported
FROM occurrence_staging
WINDOW record AS (PARTITION BY source_import, id_import, CASE WHEN source_import IS NULL OR id_import IS NULL THEN fid END)
QUALIFY row_number() OVER (record ORDER BY date_maj DESC NULLS LAST, fid DESC) = 1
