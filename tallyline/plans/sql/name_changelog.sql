-- Every distinct keyed name record with the name it stores.
SELECT "partition", "offset", key, coalesce(value, '') AS name
FROM (SELECT DISTINCT * FROM name_records WHERE key IS NOT NULL)
