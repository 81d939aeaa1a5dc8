-- The nearest known name for each unknown one, by comparing it with all of a similar length.
WITH known AS (SELECT cd_nom, lower(trim(unnest(list_append(local_names, nom_valide)), ' ')) AS name FROM taxa),
gaps AS (
    SELECT lower(trim(taxon_name, ' ')) AS typed_name, count(DISTINCT (workbook, line_no)) AS n_lines
    FROM inventory_sheets
    WHERE typed_name != '' AND NOT EXISTS (FROM known WHERE name = lower(trim(taxon_name, ' ')))
    GROUP BY ALL
),
-- levenshtein counts bytes, so each letter beyond ASCII is swapped for a capital, which no lower-cased name has.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM (SELECT name FROM known UNION SELECT typed_name FROM gaps))
),
nearest AS (
    SELECT typed_name, name AS suggested_name, cd_nom, levenshtein(gap.spelling, other.spelling)::INTEGER AS distance
    FROM (SELECT *, translate(typed_name, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling FROM gaps, alphabet) AS gap
    JOIN (SELECT *, translate(name, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling FROM known, alphabet) AS other
        ON length(name) BETWEEN length(typed_name) - 2 AND length(typed_name) + 2
    WHERE name != '' AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY typed_name ORDER BY distance, cd_nom, name) = 1
)
SELECT typed_name, n_lines, suggested_name, cd_nom, distance FROM gaps LEFT JOIN nearest USING (typed_name)
