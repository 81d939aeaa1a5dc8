-- The entities with a tag in their comments, and the rows that they link.
SELECT kind, entity_id, fid,
    fid IN (SELECT fid FROM transect_staging) AND entity_id = min(entity_id) OVER (PARTITION BY kind, fid) AS linked,
    nullif(trim(regexp_replace(comments, '\[import:\d{1,18}\]', '', 'g'), ' '), '') AS comments
FROM (SELECT *, try_cast(regexp_extract(comments, '\[import:(\d{1,18})\]', 1) AS BIGINT) AS fid FROM stored_monitoring)
WHERE fid IS NOT NULL
