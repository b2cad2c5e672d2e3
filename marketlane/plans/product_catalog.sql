-- Every product with the sorted distinct names of its existing categories.
WITH names AS (
  SELECT cp.product_id, list_sort(list_distinct(list(c.name))) AS categories
  FROM category_product cp JOIN categories c ON c.id = cp.category_id GROUP BY cp.product_id
)
SELECT p.id, p.name, p.price, COALESCE(n.categories, []::VARCHAR[]) AS categories
FROM products p LEFT JOIN names n ON n.product_id = p.id
