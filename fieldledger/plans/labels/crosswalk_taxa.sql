-- Each line's taxon, by the first rule that has a candidate.
WITH lines AS (
    SELECT DISTINCT workbook, line_no, nullif(lower(trim(taxon_name, ' ')), '') AS name,
        CASE WHEN regexp_full_match(trim(cd_nom, ' '), '\d{1,18}') THEN cd_nom::BIGINT END AS given
    FROM inventory_sheets
),
candidates AS (
    SELECT workbook, line_no, 1 AS rule, cd_nom FROM lines JOIN taxa ON cd_nom = given
    UNION SELECT workbook, line_no, 2, cd_nom FROM lines
        JOIN (SELECT cd_nom, lower(trim(unnest(local_names), ' ')) AS name FROM taxa) USING (name)
    UNION SELECT workbook, line_no, 3, cd_nom FROM lines JOIN taxa ON name = lower(trim(nom_valide, ' '))
    UNION SELECT workbook, line_no, 4, NULL FROM lines
)
SELECT workbook, line_no, min(cd_nom) AS cd_nom, ['given', 'checklist', 'valid_name', 'none'][rule] AS matched_by,
    count(cd_nom) AS n_candidates
FROM candidates
GROUP BY workbook, line_no, rule
QUALIFY rule = min(rule) OVER (PARTITION BY workbook, line_no)
