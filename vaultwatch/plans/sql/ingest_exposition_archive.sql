-- Archived lines parsed into samples: valid lines only, labels decoded.
WITH l AS (
  SELECT file, line_no, rtrim(regexp_replace(line, '\r$', ''), ' ') AS t FROM exposition_lines
),
s AS (
  SELECT file, line_no, t,
    regexp_extract(t, '^([A-Za-z_:][A-Za-z0-9_:]*)', 1) AS metric,
    regexp_extract(t, '^[^{ ]*\{(.*)\} ', 1) AS labels,
    regexp_extract(t, ' ([^ ]+)( -?[0-9]+)?$', 1) AS v,
    regexp_extract(t, ' [^ ]+ (-?[0-9]+)$', 1) AS ms
  FROM l
  WHERE t <> '' AND NOT starts_with(t, '#')
    AND regexp_full_match(t,
      '[A-Za-z_:][A-Za-z0-9_:]*(\{(([A-Za-z_][A-Za-z0-9_]*="([^"\\\n]|\\[\\"n])*")(,[A-Za-z_][A-Za-z0-9_]*="([^"\\\n]|\\[\\"n])*")*,?)?\})? ([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Inf|NaN)( -?[0-9]+)?')
),
p AS (
  SELECT *,
    regexp_extract_all(labels, '([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"', 1) AS ks,
    regexp_extract_all(labels, '([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"', 2) AS vs
  FROM s
),
d AS (
  SELECT *,
    list_transform(vs, lambda x: array_to_string(list_transform(string_split(x, '\\'), lambda y: replace(replace(y, '\"', '"'), '\n', chr(10))), '\')) AS dv
  FROM p
)
SELECT file, line_no, metric,
  regexp_replace(split_part(file, '/', 3), '_([^_]*)$', ':\1') AS instance,
  CASE WHEN list_position(ks, 'name') > 0 THEN dv[list_position(ks, 'name')] END AS name,
  CASE WHEN list_position(ks, 'level') > 0 THEN dv[list_position(ks, 'level')] END AS level,
  CASE WHEN list_position(ks, 'status') > 0 THEN dv[list_position(ks, 'status')] END AS status,
  CASE WHEN v IN ('+Inf', 'Inf') THEN CAST('inf' AS DOUBLE) WHEN v = '-Inf' THEN CAST('-inf' AS DOUBLE)
       WHEN v = 'NaN' THEN CAST('nan' AS DOUBLE) ELSE CAST(v AS DOUBLE) END AS value,
  CASE WHEN ms <> '' THEN make_timestamptz(CAST(ms AS BIGINT) * 1000)
       ELSE make_timestamptz(epoch_us(strptime(regexp_extract(file, '/([0-9]{8}T[0-9]{6})Z\.[A-Za-z]+$', 1), '%Y%m%dT%H%M%S'))) END AS ts
FROM d
