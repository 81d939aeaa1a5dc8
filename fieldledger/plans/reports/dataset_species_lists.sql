-- Each dataset's species list.
SELECT id_dataset, cd_nom, nom_valide, count(*) AS n_occurrences, count(DISTINCT id_releve) AS n_surveys,
    min(date_min) AS first_seen, max(date_max) AS last_seen,
    sum(list_sum([c.count_min FOR c IN countings]))::BIGINT AS total_min,
    sum(list_sum([c.count_max FOR c IN countings]))::BIGINT AS total_max
FROM stored_occurrences JOIN stored_surveys USING (id_releve) LEFT JOIN taxa USING (cd_nom)
WHERE cd_nom IS NOT NULL AND NOT EXISTS (
    FROM terms WHERE id_nomenclature = id_nomenclature_grp_typ AND mnemo_type = 'TYP_GRP' AND cd_nomenclature = 'PASS')
GROUP BY ALL
