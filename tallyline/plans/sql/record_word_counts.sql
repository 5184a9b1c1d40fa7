-- Words per distinct record of the words topic, split at single spaces (trailing spaces dropped).
SELECT "partition", "offset",
       CAST(CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN 1
                 WHEN rtrim(value, ' ') = '' THEN 0
                 ELSE len(string_split(rtrim(value, ' '), ' ')) END AS INTEGER) AS words
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM word_records)
