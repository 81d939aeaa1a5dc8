-- The 10 km squares in which pending sightings would be a taxon's first record.
WITH records AS (
    SELECT fid, cd_nom, geom_local FROM occurrence_staging WHERE import_valid AND date_import IS NULL
    UNION ALL SELECT NULL, cd_nom, geom_local FROM stored_occurrences JOIN stored_surveys USING (id_releve)
),
placed AS (
    SELECT fid, cd_nom,
        floor((list_min([v.x FOR v IN vertices]) + list_max([v.x FOR v IN vertices])) / 2 / 10000)::BIGINT AS cell_x,
        floor((list_min([v.y FOR v IN vertices]) + list_max([v.y FOR v IN vertices])) / 2 / 10000)::BIGINT AS cell_y
    FROM (SELECT *, flatten(flatten([piece.rings FOR piece IN geom_local.pieces])) AS vertices FROM records)
    WHERE cd_nom IS NOT NULL AND geom_local.srid = 2154 AND len(vertices) > 0
        AND len([v FOR v IN vertices IF isfinite(v.x) AND isfinite(v.y)]) = len(vertices)
),
known AS (SELECT DISTINCT cd_nom, cell_x, cell_y FROM placed WHERE fid IS NULL)
SELECT cd_nom, cell_x, cell_y, count(*) AS n_rows, min(fid) AS first_fid,
    (SELECT count(*)::INTEGER FROM known
        WHERE cd_nom = new.cd_nom AND abs(cell_x - new.cell_x) <= 1 AND abs(cell_y - new.cell_y) <= 1) AS known_neighbours,
    NOT EXISTS (FROM stored_occurrences WHERE cd_nom = new.cd_nom) AS new_to_store
FROM placed AS new ANTI JOIN known USING (cd_nom, cell_x, cell_y)
GROUP BY cd_nom, cell_x, cell_y
