-- One flat record per counting whose survey is stored.
SELECT id_occurrence, counting_no::INTEGER AS counting_no, counting.id_counting,
    id_releve, id_dataset, date_min, date_max, observers_txt, altitude_min, altitude_max,
    cd_nom, nom_cite, nom_valide, counting.count_min, counting.count_max,
    CASE WHEN json_type(try_cast(counting.additional_fields AS JSON), '$.presence') = 'VARCHAR'
        THEN counting.additional_fields ->> '$.presence' END AS presence,
    coalesce(array_to_string(list_sort(list_distinct([
        name FOR name IN list_concat(
            json_keys(try_cast(survey.additional_fields AS JSON)), json_keys(try_cast(occurrence.additional_fields AS JSON)))
        IF name NOT IN ('fids_import', 'fid_import')
    ])), ','), '') AS extra_keys
FROM (SELECT *, unnest(countings) AS counting, generate_subscripts(countings, 1) AS counting_no FROM stored_occurrences) AS occurrence
JOIN stored_surveys AS survey USING (id_releve)
LEFT JOIN taxa USING (cd_nom)
WHERE counting IS NOT NULL
