-- Topic records from console lines: keyed topics split at the first colon, words unkeyed.
SELECT entry_id, topic,
       CASE WHEN topic IN ('messages', 'trigrams') AND strpos(line, ':') > 0
            THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
       CASE WHEN topic IN ('messages', 'trigrams')
            THEN CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END
            ELSE line END AS value,
       CASE WHEN topic IN ('messages', 'trigrams') THEN strpos(line, ':') > 0 ELSE true END AS published
FROM console_lines
