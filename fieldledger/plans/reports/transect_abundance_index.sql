-- Yearly individuals per walk of each transect and taxon.
WITH walks AS (
    SELECT *, year(visit_date_min)::INTEGER AS visit_year FROM transect_staging
    WHERE transect IS NOT NULL AND visit_date_min IS NOT NULL
),
counts AS (FROM walks WHERE cd_nom IS NOT NULL AND effectif > 0)
SELECT transect, visit_year, cd_nom, n_walks, count(DISTINCT visit_date_min) AS n_walks_seen,
    coalesce(sum(effectif), 0)::BIGINT AS total, total / n_walks AS per_walk
FROM (SELECT transect, visit_year, count(DISTINCT visit_date_min) AS n_walks FROM walks GROUP BY ALL)
JOIN (SELECT DISTINCT transect, cd_nom FROM counts) USING (transect)
LEFT JOIN counts USING (transect, visit_year, cd_nom)
GROUP BY transect, visit_year, cd_nom, n_walks
