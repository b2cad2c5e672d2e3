-- Per category: distinct existing products, link rows, and their price range and lower median.
WITH members AS (
  SELECT DISTINCT cp.category_id, p.id, p.price FROM category_product cp JOIN products p ON p.id = cp.product_id
), prices AS (
  SELECT category_id, COUNT(*) AS products, MIN(price) AS min_price, MAX(price) AS max_price,
         AVG(price) AS avg_price, quantile_disc(price, 0.5) AS median_price
  FROM members GROUP BY 1
), links AS (SELECT category_id, COUNT(*) AS links FROM category_product GROUP BY 1)
SELECT c.id, c.name, CAST(COALESCE(pr.products, 0) AS BIGINT) AS products, CAST(COALESCE(l.links, 0) AS BIGINT) AS links,
       pr.min_price, pr.max_price, pr.avg_price, pr.median_price
FROM categories c LEFT JOIN prices pr ON pr.category_id = c.id LEFT JOIN links l ON l.category_id = c.id
