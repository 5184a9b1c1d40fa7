-- Compacted names topic: last records whose value is not null.
SELECT * FROM (
  SELECT key, arg_max_null(value, "offset") AS value, arg_max("partition", "offset") AS "partition",
         max("offset") AS "offset", arg_max("timestamp", "offset") AS "timestamp"
  FROM name_records WHERE key IS NOT NULL
  GROUP BY key)
WHERE value IS NOT NULL
