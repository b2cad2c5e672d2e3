-- Per customer: last order, orders and money spent, each scored by the share of customers with a lower value.
WITH customers AS (
    SELECT lower(email) AS customer, MAX(time) AS last_order, COUNT(*) AS orders,
           CAST(SUM(CAST(price AS DECIMAL(38, 6))) AS DECIMAL(38, 6)) AS spent
    FROM shop_orders GROUP BY 1)
SELECT customer, last_order, orders, spent,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM customers
