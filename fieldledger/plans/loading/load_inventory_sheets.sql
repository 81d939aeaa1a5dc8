-- Each distinct line's cells as dates and counts.
WITH cells AS (
    SELECT DISTINCT workbook, line_no,
        nullif(trim(date_min, ' '), '') AS start_text, nullif(trim(date_max, ' '), '') AS end_text,
        nullif(trim(count_min, ' '), '') AS low_text, nullif(trim(count_max, ' '), '') AS high_text,
        nullif(trim(place_name, ' '), '') AS place_name
    FROM inventory_sheets
),
typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d') AND NOT contains(cell, '0000')
            THEN try_strptime(cell, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END FOR cell IN [start_text, end_text]] AS days,
        [CASE WHEN regexp_full_match(cell, '-?\d+') THEN try_cast(cell AS INTEGER) END
            FOR cell IN [low_text, high_text]] AS counts
    FROM cells
)
SELECT workbook, line_no, days[1] AS date_min, days[2] AS date_max,
    low_text IS NULL AND high_text IS NULL AS presence,
    CASE WHEN presence THEN 1 WHEN low_text IS NULL THEN counts[2] ELSE counts[1] END AS count_min,
    CASE WHEN presence THEN 1 WHEN high_text IS NULL THEN counts[1] ELSE counts[2] END AS count_max,
    place_name,
    concat_ws(',',
        CASE WHEN high_text IS NOT NULL AND counts[2] IS NULL THEN 'count_max' END,
        CASE WHEN low_text IS NOT NULL AND counts[1] IS NULL THEN 'count_min' END,
        CASE WHEN end_text IS NOT NULL AND days[2] IS NULL THEN 'date_max' END,
        CASE WHEN days[1] IS NULL THEN 'date_min' END) AS bad_columns
FROM typed
