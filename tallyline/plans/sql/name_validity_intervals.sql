-- Each name record with the span until the key's next record by (timestamp, offset).
SELECT key, "offset", coalesce(value, '') AS name, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "offset") AS valid_to
FROM (SELECT DISTINCT * FROM name_records WHERE key IS NOT NULL)
