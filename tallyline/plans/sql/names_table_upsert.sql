-- The merged current-names table: per key, the record with the greatest offset.
SELECT key, coalesce(arg_max_null(value, "offset"), '') AS name, max("offset") AS "offset",
       arg_max("timestamp", "offset") AS "timestamp"
FROM name_records WHERE key IS NOT NULL
GROUP BY key
