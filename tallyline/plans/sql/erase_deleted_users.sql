WITH records AS (
    SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType
    FROM (FROM message_records UNION ALL FROM name_records)
)
SELECT * FROM records r
WHERE (topic = 'trigrams' AND key IS NOT NULL AND value IS NULL)
   OR NOT EXISTS (
    FROM name_records d
    WHERE d.key = r.key AND d.value IS NULL AND r.timestamp <= d.timestamp)
