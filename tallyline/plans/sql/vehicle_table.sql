-- Typed vehicles, each distinct line once.
WITH lines AS (
  SELECT min(line_id) AS line_id, replace(value, chr(0), '') AS line FROM emission_lines GROUP BY 2
), fields AS (
  SELECT line_id, string_split(line, chr(9)) AS raw,
         list_transform(string_split(line, chr(9)), lambda f: regexp_replace(
           regexp_replace(f, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')) AS f
  FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
), numbers AS (
  SELECT *, list_transform([f[11], f[22]], lambda t: CASE WHEN regexp_full_match(t,
    '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)')
    THEN TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE) END) AS x
  FROM fields WHERE len(f) >= 22 AND raw[22] <> 'co2_g_km'
), vehicles AS (
  SELECT line_id, nullif(f[1], '') AS rec_id, nullif(f[2], '') AS region,
         nullif(f[3], '') AS mfr_group, upper(nullif(f[4], '')) AS make, nullif(f[5], '') AS model,
         upper(nullif(f[14], '')) AS fuel, CASE WHEN isfinite(x[1]) THEN x[1] END AS mass_kg,
         CASE WHEN regexp_full_match(f[20], '[0-9]+') THEN TRY_CAST(f[20] AS BIGINT) END AS registrations,
         CASE WHEN regexp_full_match(f[21], '[0-9]+') THEN TRY_CAST(f[21] AS INTEGER) END AS "year",
         CASE WHEN isfinite(x[2]) THEN x[2] END AS co2
  FROM numbers
)
SELECT * FROM vehicles
