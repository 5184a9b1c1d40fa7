-- Per register file: lines that are blank, carry NULs, are short, parse, or do not parse
-- (empty field or other text), and non-blank lines repeating an earlier line's text.
WITH c AS (
  SELECT file_name, replace(value, chr(0), '') AS line, contains(value, chr(0)) AS nul
  FROM emission_lines
), f AS (
  SELECT file_name, line, nul, regexp_matches(line, '[^\x00-\x20]') AS visible,
         string_split(line, chr(9))[22] AS field,
         regexp_replace(string_split(line, chr(9))[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM c
), g AS (
  SELECT *, regexp_full_match(t, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)') AS ok
  FROM f
), counts AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT visible) AS blank,
         count(*) FILTER (WHERE nul) AS with_nul,
         count(*) FILTER (WHERE visible AND field IS NULL) AS short,
         count(*) FILTER (WHERE visible AND field IS NOT NULL AND ok) AS parsed,
         count(*) FILTER (WHERE visible AND field IS NOT NULL AND NOT ok AND t = '') AS unparsed_empty,
         count(*) FILTER (WHERE visible AND field IS NOT NULL AND NOT ok AND t <> '') AS unparsed_text
  FROM g GROUP BY file_name
), rep AS (
  SELECT file_name, CAST(sum(n - 1) AS BIGINT) AS repeated
  FROM (SELECT file_name, line, count(*) AS n FROM g WHERE visible GROUP BY 1, 2) GROUP BY 1
)
SELECT c.file_name, lines, blank, with_nul, short, parsed, unparsed_empty, unparsed_text,
       coalesce(repeated, 0) AS repeated
FROM counts c LEFT JOIN rep USING (file_name)
