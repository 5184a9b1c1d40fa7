-- Every key's stored name after all records.
SELECT key, coalesce(arg_max_null(value, "offset"), '') AS name
FROM name_records WHERE key IS NOT NULL
GROUP BY key
