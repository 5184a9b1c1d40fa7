-- Per topic partition: rows, distinct records, copies, offset span and gaps, producer
-- retries (same key, value and time under a new offset) and records older than an
-- earlier-arrived record of the partition.
WITH all_rows AS (
  SELECT * FROM message_records UNION ALL SELECT * FROM name_records UNION ALL SELECT * FROM word_records
), vol AS (
  SELECT topic, "partition", count(*) AS rows FROM all_rows GROUP BY 1, 2
), recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM all_rows
), late AS (
  SELECT *, greatest(0, coalesce(max(epoch_us("timestamp")) OVER (
                PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), epoch_us("timestamp"))
              - epoch_us("timestamp")) AS lateness_us
  FROM recs
), per_part AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
         max("offset") AS last_offset, count(*) FILTER (WHERE lateness_us > 0) AS late_records,
         max(lateness_us) / 1000000 AS max_lateness_s
  FROM late GROUP BY 1, 2
), sends AS (
  SELECT topic, "partition", CAST(sum(n - 1) AS BIGINT) AS retries
  FROM (SELECT topic, "partition", key, value, "timestamp", count(*) AS n FROM recs GROUP BY ALL)
  GROUP BY 1, 2
)
SELECT v.topic, v."partition", v.rows, p.records, v.rows - p.records AS copies,
       p.first_offset, p.last_offset, p.last_offset - p.first_offset + 1 - p.records AS offset_gaps,
       s.retries, p.late_records, p.max_lateness_s
FROM vol v JOIN per_part p USING (topic, "partition") JOIN sends s USING (topic, "partition")
