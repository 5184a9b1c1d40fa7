-- Each message with its key's name after all updates, or '? key'.
WITH cur AS (
  SELECT key, coalesce(arg_max_null(value, "offset"), '') AS name
  FROM name_records WHERE key IS NOT NULL GROUP BY key
)
SELECT m."partition", m."offset", m.key AS uid, m.value AS msg,
       coalesce(cur.name, '? ' || coalesce(m.key, 'null')) AS name
FROM (SELECT DISTINCT "partition", "offset", key, value FROM message_records) m
LEFT JOIN cur ON m.key = cur.key
