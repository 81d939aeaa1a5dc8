-- The families of sites that share a name or a line, through chains of any length.
WITH RECURSIVE placed AS (
    SELECT *, min(fid) OVER (PARTITION BY transect, geom_local) AS site_fid
    FROM @transect_shapes WHERE usable AND trim(transect, ' ') != ''
),
sites AS (SELECT site_fid, transect, lower(trim(transect, ' ')) AS name, geom_local FROM placed WHERE fid = site_fid),
links AS (
    SELECT a.site_fid AS a, b.site_fid AS b FROM sites AS a JOIN sites AS b USING (name)
    UNION SELECT a.site_fid, b.site_fid FROM sites AS a JOIN sites AS b ON a.geom_local IS NOT DISTINCT FROM b.geom_local
),
reached AS (SELECT a AS site_fid, b AS other FROM links UNION SELECT site_fid, b FROM reached JOIN links ON a = other),
families AS (SELECT site_fid, min(other) AS family_fid, count(*) AS family_size FROM reached GROUP BY ALL),
latest AS (
    SELECT family_fid, last(transect ORDER BY visit_date_min NULLS FIRST, fid) AS current_name
    FROM placed JOIN families USING (site_fid) GROUP BY ALL
)
SELECT site_fid, transect, family_fid, family_size, current_name
FROM sites JOIN families USING (site_fid) JOIN latest USING (family_fid)
