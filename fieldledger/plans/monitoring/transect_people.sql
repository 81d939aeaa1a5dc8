-- Transect staging with each row's name prefix and the person whose name was typed on it.
SELECT walk.*, split_part(transect, '_', 1) AS prefix, id_role
FROM transect_staging AS walk
LEFT JOIN (SELECT lower(nom_role || ' ' || prenom_role) AS name, min(id_role) AS id_role FROM persons GROUP BY ALL)
    ON name = lower(determiner)
