-- One row per distinct (topic, partition, offset) across the three topics.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT * FROM message_records UNION ALL SELECT * FROM name_records UNION ALL SELECT * FROM word_records)
