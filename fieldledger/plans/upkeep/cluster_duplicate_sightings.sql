-- The clusters of nearby sightings by different people, from all pairs of one taxon and day.
WITH RECURSIVE points AS (
    SELECT fid, cd_nom, date_min::DATE AS seen_on, id_digitiser, vertices[1].x AS x, vertices[1].y AS y
    FROM @sighting_shapes WHERE usable AND geom_local.type = 'Point'
),
links AS (
    SELECT a.fid AS a, b.fid AS b FROM points AS a JOIN points AS b USING (cd_nom, seen_on)
    WHERE a.id_digitiser != b.id_digitiser AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 50
),
starts AS (SELECT a AS fid FROM links GROUP BY a HAVING a < min(b)),
reached AS (SELECT fid, fid AS start FROM starts UNION SELECT b, start FROM reached JOIN links ON a = fid),
members AS (SELECT fid, min(start) AS cluster_fid FROM reached GROUP BY fid)
SELECT fid, cluster_fid, count(*) OVER whole AS cluster_size, count(DISTINCT id_digitiser) OVER whole AS n_digitisers
FROM members JOIN points USING (fid)
WINDOW whole AS (PARTITION BY cluster_fid)
