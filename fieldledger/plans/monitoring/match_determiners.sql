-- Each typed name with the person it matches, or else one who is spelled alike.
WITH people AS (SELECT id_role, nom_role || ' ' || prenom_role AS name FROM persons),
typed AS (SELECT determiner, count(*) AS n_rows FROM transect_staging WHERE determiner IS NOT NULL GROUP BY ALL),
forms AS (
    SELECT name, list_sort(regexp_extract_all(strip_accents(lower(name)), '[^ -]+')) AS words
    FROM (SELECT name FROM people UNION SELECT determiner FROM typed)
),
alike AS (SELECT words, min(id_role) AS alike_role FROM people JOIN forms USING (name) WHERE len(words) > 0 GROUP BY ALL)
SELECT determiner, n_rows, count(id_role) AS n_matches, min(id_role) AS id_role,
    CASE WHEN n_matches = 0 THEN min(alike_role) END AS suggested_role
FROM typed
JOIN forms ON forms.name = determiner
LEFT JOIN alike USING (words)
LEFT JOIN people ON lower(people.name) = lower(determiner)
GROUP BY determiner, n_rows
