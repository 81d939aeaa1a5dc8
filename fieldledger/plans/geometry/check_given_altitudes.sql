-- Points whose typed altitude is more than 100 metres off their terrain cell.
SELECT fid, altitude_min, altitude_max, altitude AS terrain_altitude,
    greatest(abs(altitude_min::BIGINT - altitude), abs(altitude_max::BIGINT - altitude)) AS gap
FROM @sighting_shapes
JOIN terrain_cells ON ix = floor(vertices[1].x / 250) AND iy = floor(vertices[1].y / 250)
WHERE usable AND geom_local.type = 'Point' AND gap > 100
