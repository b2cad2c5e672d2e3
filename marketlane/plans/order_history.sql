-- Every order with its distinct existing products (first line's quantity), sorted by name.
WITH l AS (SELECT DISTINCT ON (id) * FROM order_product),
first AS (SELECT order_id, product_id, arg_min(quantity, id) AS quantity FROM l GROUP BY 1, 2),
cats AS (SELECT cp.product_id, list_sort(list_distinct(list(c.name))) AS categories
         FROM category_product cp JOIN categories c ON c.id = cp.category_id GROUP BY 1),
items AS (SELECT f.order_id, {'name': p.name, 'categories': COALESCE(cats.categories, []::VARCHAR[]), 'price': p.price, 'quantity': f.quantity} AS item
          FROM first f JOIN products p ON p.id = f.product_id LEFT JOIN cats ON cats.product_id = p.id),
baskets AS (SELECT order_id, list_sort(list(item)) AS products FROM items GROUP BY 1)
SELECT o.id AS order_id, o.email, COALESCE(b.products, []) AS products, o.price, o.status,
       strftime(o.time, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(o.time) % 1000000 = 0 THEN ''
            ELSE '.' || lpad(CAST(microsecond(o.time) % 1000000 AS VARCHAR), 6, '0') END AS timestamp
FROM shop_orders o LEFT JOIN baskets b ON b.order_id = o.id
