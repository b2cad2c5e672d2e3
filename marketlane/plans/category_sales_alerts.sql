-- Days on which a category's completed quantity is over three standard deviations from its 28 days before.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product),
daily AS (
    SELECT CAST(o.time AS DATE) AS day, c.id AS category_id, CAST(SUM(l.quantity) AS HUGEINT) AS quantity
    FROM lines l
    JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
    JOIN products p ON p.id = l.product_id
    JOIN category_product cp ON cp.product_id = l.product_id
    JOIN categories c ON c.id = cp.category_id
    GROUP BY 1, 2),
calendar AS (
    SELECT category_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT category_id FROM daily), (SELECT MIN(day) AS first, MAX(day) AS last FROM daily)),
filled AS (
    SELECT day, category_id, COALESCE(quantity, 0) AS quantity FROM calendar LEFT JOIN daily USING (day, category_id)),
judged AS (
    SELECT *, COUNT(*) OVER w AS days, COUNT(*) FILTER (WHERE quantity > 0) OVER w AS sold_days,
           SUM(quantity) OVER w AS total, SUM(quantity * quantity) OVER w AS squares
    FROM filled
    WINDOW w AS (PARTITION BY category_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, category_id, CAST(quantity AS BIGINT) AS quantity, total / 28.0::DOUBLE AS expected
FROM judged
WHERE days = 28 AND sold_days >= 7
  AND (28 * quantity - total) * (28 * quantity - total) > 9 * (28 * squares - total * total)
