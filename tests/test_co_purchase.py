"""Co-purchased pairs with large orders, checked against direct pair counting."""

from itertools import combinations

from marketlane.operators.reports import product_co_purchase


def test_pairs_of_large_orders_are_counted_once(spark):
    # Made-up orders: many small baskets, and six large ones over the same products.
    lines = []
    line_id = 0
    baskets = {}
    for o in range(1, 41):
        baskets[o] = sorted({1 + (o * k) % 13 for k in range(1, 4)})
    for o in range(41, 47):
        baskets[o] = list(range(1, 30)) + [100 + o]
    baskets[47] = [1, 2]
    baskets[47].append(2)
    for o, items in baskets.items():
        for p in items:
            line_id += 1
            lines.append((line_id, 1, p, o))
    lines.append((line_id + 1, 1, 999, 1))  # unknown product
    lines.append((line_id + 2, 1, 1, 999))  # unknown order
    order_df = spark.createDataFrame([(o,) for o in baskets], "id long")
    products_df = spark.createDataFrame([(p,) for p in range(1, 200)], "id long")
    lines_df = spark.createDataFrame(lines, "id long, quantity long, product_id long, order_id long")
    got = {(r.product_a, r.product_b): r.orders
           for r in product_co_purchase(order_df, lines_df, products_df, 5, block=4).collect()}
    counts = {}
    for items in baskets.values():
        for a, b in combinations(sorted(set(items)), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 5}
