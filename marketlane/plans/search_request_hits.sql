-- Per logged search: its string name and category terms, and the sizes of both answers,
-- matching every term against every product and category directly.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'search'),
v AS (SELECT seq, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
p AS (SELECT seq,
        CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
        CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.category') = 'VARCHAR' THEN j ->> '$.category' END AS category
      FROM v),
pairs AS (SELECT DISTINCT name, category FROM p),
el AS (SELECT DISTINCT cp.product_id, cp.category_id FROM category_product cp
       JOIN products x ON x.id = cp.product_id JOIN categories c ON c.id = cp.category_id),
pm AS (SELECT pr.name, pr.category, x.id FROM pairs pr JOIN products x
       ON pr.name IS NULL OR lower(x.name) LIKE '%' || lower(pr.name) || '%'),
ph AS (SELECT DISTINCT pr.category, el.product_id FROM (SELECT DISTINCT category FROM pairs WHERE category IS NOT NULL) pr
       JOIN categories c ON lower(c.name) LIKE '%' || lower(pr.category) || '%' JOIN el ON el.category_id = c.id),
prod AS (SELECT pm.name, pm.category, COUNT(*) AS products FROM pm
         WHERE pm.category IS NULL OR EXISTS (SELECT 1 FROM ph WHERE ph.category = pm.category AND ph.product_id = pm.id)
         GROUP BY ALL),
cm AS (SELECT pr.name, pr.category, c.id FROM pairs pr JOIN categories c
       ON pr.category IS NULL OR lower(c.name) LIKE '%' || lower(pr.category) || '%'),
cg AS (SELECT DISTINCT pr.name, el.category_id FROM (SELECT DISTINCT name FROM pairs WHERE name IS NOT NULL) pr
       JOIN products x ON lower(x.name) LIKE '%' || lower(pr.name) || '%' JOIN el ON el.product_id = x.id),
cat AS (SELECT cm.name, cm.category, COUNT(*) AS categories FROM cm
        WHERE cm.name IS NULL OR EXISTS (SELECT 1 FROM cg WHERE cg.name = cm.name AND cg.category_id = cm.id)
        GROUP BY ALL)
SELECT p.seq, p.name, p.category, CAST(COALESCE(prod.products, 0) AS BIGINT) AS products,
       CAST(COALESCE(cat.categories, 0) AS BIGINT) AS categories
FROM p
LEFT JOIN prod ON prod.name IS NOT DISTINCT FROM p.name AND prod.category IS NOT DISTINCT FROM p.category
LEFT JOIN cat ON cat.name IS NOT DISTINCT FROM p.name AND cat.category IS NOT DISTINCT FROM p.category
