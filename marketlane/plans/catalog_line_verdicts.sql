-- First broken rule per upload line: field count, price, then a name already stored or on an
-- earlier well-formed line of the same upload.
WITH f AS (
  SELECT upload_id, line_no, string_split(line, ',') AS parts FROM catalog_lines
), t AS (
  SELECT upload_id, line_no, len(parts) AS n, parts[2] AS name,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS p FROM f
), v AS (
  SELECT *, CASE WHEN n = 3 AND regexp_full_match(p, '[+-]?((\d(_?\d)*)?\.\d(_?\d)*([eE][+-]?\d(_?\d)*)?|\d(_?\d)*\.?([eE][+-]?\d(_?\d)*)?|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]|[nN][aA][nN])')
            THEN CASE WHEN regexp_full_match(p, '[+-]?[nN][aA][nN]') THEN CAST('nan' AS DOUBLE)
                      ELSE TRY_CAST(replace(p, '_', '') AS DOUBLE) END END AS price
  FROM t
), ok AS (
  SELECT upload_id, name, MIN(line_no) AS first_line FROM v
  WHERE n = 3 AND price IS NOT NULL AND (price > 0 OR isnan(price)) GROUP BY 1, 2
)
SELECT v.upload_id, v.line_no,
  CASE WHEN v.n <> 3 THEN 'Incorrect number of values on line ' || v.line_no || '.'
       WHEN v.price IS NULL OR (NOT isnan(v.price) AND v.price <= 0) THEN 'Incorrect price on line ' || v.line_no || '.'
       WHEN v.name IN (SELECT name FROM products) OR v.line_no > ok.first_line THEN 'Product ' || v.name || ' already exists.'
  END AS error
FROM v LEFT JOIN ok ON ok.upload_id = v.upload_id AND ok.name = v.name
