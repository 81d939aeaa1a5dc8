-- One observation per row, numbered by taxon name.
WITH coded AS (SELECT mnemo_type || '/' || cd_nomenclature AS code, min(id_nomenclature) AS id FROM terms GROUP BY ALL)
SELECT fid, row_number() OVER (ORDER BY nom_complet NULLS LAST, fid) AS id_observation,
    cd_nom, nom_complet AS comments, obs_comment, effectif,
    (SELECT id FROM coded WHERE code = 'METH_OBS/0') AS id_nomenclature_obs_technique,
    (SELECT id FROM coded WHERE code = 'METH_DETERMIN/0') AS id_nomenclature_determination_method,
    (SELECT id FROM coded WHERE code = 'TYP_DENBR/Co') AS id_nomenclature_type_count,
    (SELECT id FROM coded WHERE code = 'OBJ_DENBR/IND') AS id_nomenclature_obj_count
FROM transect_staging
