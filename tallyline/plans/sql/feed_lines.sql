-- Feed lines '[date] name: msg' of the 5-second-bucket enrichment, dated by message time in UTC.
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp", epoch_us("timestamp") // 5000000 AS b
  FROM message_records
), u AS (
  SELECT key, epoch_us("timestamp") // 5000000 AS b, coalesce(arg_max_null(value, "offset"), '') AS name
  FROM name_records WHERE key IS NOT NULL GROUP BY 1, 2
)
SELECT m."partition", m."offset",
       '[' || strftime(timezone('UTC', m."timestamp"), '%a %b %d %H:%M:%S UTC %Y') || '] '
           || coalesce(u.name, '? ' || coalesce(m.key, 'null')) || ': ' || coalesce(m.value, 'null') AS line
FROM m ASOF LEFT JOIN u ON m.key = u.key AND m.b >= u.b
