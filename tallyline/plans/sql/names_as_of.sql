-- Each key's name at 2026-03-02 14:00:00 UTC (latest timestamp, then greatest offset).
SELECT key, coalesce(arg_max_null(value, ("timestamp", "offset")), '') AS name,
       max("timestamp") AS "timestamp", arg_max("offset", ("timestamp", "offset")) AS "offset"
FROM name_records
WHERE key IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-02 14:00:00+00'
GROUP BY key
