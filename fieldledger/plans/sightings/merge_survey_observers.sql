-- The stored and the incoming pairs of survey and observer.
SELECT id_releve, id_role, bool_and(incoming) AS added
FROM (
    SELECT id_releve, unnest(observers) AS id_role, false AS incoming FROM stored_surveys
    UNION ALL
    SELECT id_releve, unnest(coalesce(observers, [id_digitiser])), true FROM occurrence_staging
    WHERE import_valid AND date_import IS NULL AND id_releve IS NOT NULL
)
WHERE id_role IS NOT NULL
GROUP BY ALL
