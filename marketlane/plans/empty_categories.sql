-- Categories with no link to an existing product.
SELECT id, name FROM categories c
WHERE NOT EXISTS (SELECT 1 FROM category_product cp JOIN products p ON p.id = cp.product_id WHERE cp.category_id = c.id)
