-- Per hour, the ten words whose use grew most over the hour before.
WITH used AS (
  SELECT h, word, count(*) AS uses FROM (
    SELECT epoch_us("timestamp") // 3600000000 AS h, unnest(string_split(lower(value), ' ')) AS word
    FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM word_records
          WHERE value IS NOT NULL))
  WHERE word <> '' GROUP BY 1, 2
), grown AS (
  SELECT u.h, u.word, u.uses, coalesce(b.uses, 0) AS uses_before
  FROM used u LEFT JOIN used b ON b.h = u.h - 1 AND b.word = u.word
)
SELECT make_timestamp(h * 3600000000) AS hour_start,
       CAST(row_number() OVER (PARTITION BY h ORDER BY uses - uses_before DESC, word) AS INTEGER) AS "position",
       word, uses, uses_before
FROM grown WHERE uses > uses_before QUALIFY "position" <= 10
