-- Messages whose key had no name record in or before the message's 5-second bucket.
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
