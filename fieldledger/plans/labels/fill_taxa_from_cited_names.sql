-- Each sighting that isn't imported, with the taxon that its cited name stands for.
WITH names AS (
    SELECT 1 AS precedence, 'checklist' AS rule, unnest(local_names) AS name, cd_nom FROM taxa
    UNION ALL SELECT 2, 'valid_name', nom_valide, cd_nom FROM taxa
    UNION ALL SELECT 3, 'bare_name', split_part(nom_valide, '(', 1), cd_nom FROM taxa
),
by_rule AS (
    SELECT lower(trim(name, ' ')) AS folded, precedence, rule, min(cd_nom) AS cited_cd_nom, count(DISTINCT cd_nom) AS n
    FROM names GROUP BY ALL
),
best AS (SELECT * FROM by_rule WHERE folded != '' QUALIFY precedence = min(precedence) OVER (PARTITION BY folded))
SELECT fid, coalesce(s.cd_nom, cited_cd_nom) AS cd_nom, s.cd_nom IS NULL AND cited_cd_nom IS NOT NULL AS filled,
    cited_cd_nom, coalesce(rule, 'none') AS matched_by, coalesce(n, 0) AS n_candidates
FROM occurrence_staging s LEFT JOIN best ON folded = lower(trim(nom_cite, ' '))
WHERE date_import IS NULL
