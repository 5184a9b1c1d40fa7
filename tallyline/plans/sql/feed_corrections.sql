-- Messages from unknown senders with the first non-empty name published under their key.
WITH unknown AS (
WITH first_seen AS (
  SELECT key, min(epoch_us("timestamp") // 5000000) AS first_b
  FROM name_records WHERE key IS NOT NULL GROUP BY key
), m AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp", epoch_us("timestamp") // 5000000 AS b
  FROM message_records
)
SELECT m."partition", m."offset", m.key AS uid, m.value AS msg, m."timestamp" AS date
FROM m LEFT JOIN first_seen f ON m.key = f.key
WHERE f.first_b IS NULL OR f.first_b > m.b
), first_name AS (
  SELECT key, arg_min(value, ("timestamp", "offset")) AS name, min("timestamp") AS named_at
  FROM name_records WHERE value <> '' AND key IS NOT NULL GROUP BY key
)
SELECT u."partition", u."offset", u.uid, u.msg, u.date, f.name, f.named_at
FROM unknown u JOIN first_name f ON f.key = u.uid
