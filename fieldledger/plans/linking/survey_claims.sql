-- The staging rows that each stored survey lists in its JSON.
SELECT DISTINCT id_releve, meta_device_entry, try_cast(element AS BIGINT) AS fid
FROM (
    SELECT id_releve, meta_device_entry, unnest(json_extract(try_cast(additional_fields AS JSON), '$.fids_import[*]')) AS element
    FROM stored_surveys
)
WHERE json_type(element) IN ('BIGINT', 'UBIGINT') AND fid IS NOT NULL
