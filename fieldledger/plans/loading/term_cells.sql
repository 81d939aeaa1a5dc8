-- Every term cell of sighting staging, with the type that its column expects and that type's default.
WITH expected(position, suffix, term_type) AS (VALUES
    (1, 'tech_collect_campanule', 'TECHNIQUE_OBS'), (2, 'grp_typ', 'TYP_GRP'), (3, 'geo_object_nature', 'NAT_OBJ_GEO'),
    (4, 'obs_technique', 'METH_OBS'), (5, 'determination_method', 'METH_DETERMIN'), (6, 'bio_condition', 'ETA_BIO'),
    (7, 'bio_status', 'STATUT_BIO'), (8, 'behaviour', 'OCC_COMPORTEMENT'), (9, 'naturalness', 'NATURALITE'),
    (10, 'observation_status', 'STATUT_OBS'), (11, 'source_status', 'STATUT_SOURCE'), (12, 'exist_proof', 'PREUVE_EXIST'),
    (13, 'life_stage', 'STADE_VIE'), (14, 'sex', 'SEXE'), (15, 'obj_count', 'OBJ_DENBR'), (16, 'type_count', 'TYP_DENBR')
),
cells AS (
    FROM (SELECT fid, COLUMNS('^id_nomenclature_') FROM occurrence_staging)
    UNPIVOT INCLUDE NULLS (id_nomenclature FOR column_name IN (COLUMNS('^id_nomenclature_')))
)
SELECT fid, column_name, position, id_nomenclature, term_type,
    (SELECT min(id_nomenclature) FROM terms WHERE is_default AND mnemo_type = term_type) AS default_id
FROM cells JOIN expected ON column_name = 'id_nomenclature_' || suffix
