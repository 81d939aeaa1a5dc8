-- The numbered countings that linked, pending sightings still lack.
SELECT fid,
    (SELECT coalesce(max(counting.id_counting), 0) FROM (SELECT unnest(countings) AS counting FROM stored_occurrences))
        + row_number() OVER (ORDER BY id_occurrence, fid) AS id_counting,
    id_occurrence, id_nomenclature_life_stage, id_nomenclature_sex, id_nomenclature_obj_count,
    id_nomenclature_type_count, count_min, count_max,
    CASE WHEN presence THEN 'présence' ELSE 'dénombrement' END AS presence
FROM occurrence_staging
WHERE import_valid AND date_import IS NULL AND id_occurrence IS NOT NULL
    AND id_occurrence NOT IN (SELECT id_occurrence FROM stored_occurrences WHERE len(countings) > 0)
