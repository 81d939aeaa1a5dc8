-- The staging row that each stored occurrence names in its JSON.
SELECT id_occurrence, try_cast(element AS BIGINT) AS fid
FROM (SELECT id_occurrence, json_extract(try_cast(additional_fields AS JSON), '$.fid_import') AS element FROM stored_occurrences)
WHERE json_type(element) IN ('BIGINT', 'UBIGINT') AND fid IS NOT NULL
