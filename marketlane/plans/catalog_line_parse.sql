-- Each upload line split on commas; three-field lines give categories, name and price.
WITH f AS (
  SELECT upload_id, line_no, string_split(line, ',') AS parts FROM catalog_lines
), t AS (
  SELECT upload_id, line_no, len(parts) AS n, parts[1] AS cats, parts[2] AS name,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS p FROM f
)
SELECT upload_id, line_no, CAST(n AS INTEGER) AS n_fields,
       CASE WHEN n = 3 THEN string_split(cats, '|') END AS categories,
       CASE WHEN n = 3 THEN name END AS name,
       CASE WHEN n = 3 AND regexp_full_match(p, '[+-]?((\d(_?\d)*)?\.\d(_?\d)*([eE][+-]?\d(_?\d)*)?|\d(_?\d)*\.?([eE][+-]?\d(_?\d)*)?|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]|[nN][aA][nN])')
            THEN CASE WHEN regexp_full_match(p, '[+-]?[nN][aA][nN]') THEN CAST('nan' AS DOUBLE)
                      ELSE TRY_CAST(replace(p, '_', '') AS DOUBLE) END END AS price
FROM t
