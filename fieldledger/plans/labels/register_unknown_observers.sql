-- Each typed name with the listed person it stands for, or the new one that it calls for.
WITH lines AS (SELECT DISTINCT workbook, line_no, digitiser_label, observer_labels FROM inventory_sheets),
uses AS (
    SELECT determiner AS name FROM transect_staging
    UNION ALL SELECT digitiser_label FROM lines
    UNION ALL SELECT unnest(string_split(observer_labels, ';')) FROM lines
),
typed AS (SELECT trim(name, ' ') AS typed_name, count(*) AS n_uses FROM uses GROUP BY ALL),
people AS (SELECT id_role, concat_ws(' ', nom_role, prenom_role) AS name FROM persons),
forms AS (
    SELECT name, list_sort(regexp_extract_all(strip_accents(lower(name)), '[^ -]+')) AS words
    FROM (SELECT name FROM people UNION SELECT typed_name FROM typed)
),
equal AS (SELECT lower(trim(name, ' ')) AS folded, min(id_role) AS known FROM people GROUP BY ALL),
alike AS (SELECT words, min(id_role) AS similar_role FROM people JOIN forms USING (name) GROUP BY ALL),
judged AS (
    SELECT typed_name, n_uses, words, coalesce(known, similar_role) AS listed_role,
        CASE WHEN known IS NOT NULL THEN 'known' WHEN similar_role IS NOT NULL THEN 'variant'
            WHEN contains(typed_name, ' ') THEN 'added' ELSE 'incomplete' END AS outcome
    FROM typed
    JOIN forms ON name = typed_name
    LEFT JOIN alike USING (words)
    LEFT JOIN equal ON folded = lower(typed_name)
    WHERE len(words) > 0
),
spellings AS (
    SELECT words, first(typed_name ORDER BY n_uses DESC, typed_name) AS spelling
    FROM judged WHERE outcome = 'added' GROUP BY ALL
),
newcomers AS (
    SELECT words AS new_words,
        (SELECT coalesce(max(id_role), 0) FROM persons) + row_number() OVER (ORDER BY spelling) AS new_role,
        regexp_replace(spelling, ' [^ ]*$', '') AS surname, string_split(spelling, ' ')[-1] AS first_name
    FROM spellings
)
SELECT typed_name, n_uses, outcome, coalesce(listed_role, new_role) AS id_role,
    coalesce(persons.nom_role, surname) AS nom_role, coalesce(persons.prenom_role, first_name) AS prenom_role
FROM judged
LEFT JOIN persons ON persons.id_role = listed_role
LEFT JOIN newcomers ON outcome = 'added' AND new_words = words
