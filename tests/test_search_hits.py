"""Logged searches matched against names: every match is found, and a text is met only by terms whose key it contains."""

import json
import re

from pyspark.sql import functions as F

from marketlane.functions.text import like_contains_col
from marketlane.operators import search_hits


def test_matches_equal_a_comparison_of_every_pair(spark):
    # Made-up names and terms.
    names = ["Blue Mug", "mug mug", "MÜG 100%", "a\\b_c", "x", "", None, "y" * 60 + "z", "Grand Café Set"]
    terms = ["mug", "MUG", "m_g", "b%m", "%ug%", "\\b", "_", "%", "", "Ü", "é s", "y" * 40, "y" * 40 + "z", "z" * 40, "100%", "grand%set", "nothing"]
    texts = spark.createDataFrame(list(enumerate(names)), "text_id long, text string")
    asked = spark.createDataFrame([(t,) for t in terms], "term string")
    literal = asked.filter(F.length(F.regexp_replace("term", "[%_]", "")) > 0)
    expected = literal.join(texts, like_contains_col(F.col("text"), F.col("term"))).select("term", "text_id")
    got = search_hits.like_matches(asked, texts)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_article_numbers_meet_only_their_own_products(spark):
    texts = spark.range(3000).select(F.col("id").alias("text_id"), F.format_string("Mug K%07d", "id").alias("text"))
    keys = texts.filter("text_id % 3 = 0").select(F.lower(F.substring("text", 5, 8)).alias("key"))
    assert search_hits.text_keys(texts, keys).join(keys, "key").count() == 1000
    assert search_hits.text_keys(texts, keys).count() < 2 * 3000


def test_answer_sizes_equal_single_searches(spark):
    # Made-up catalog and searches. A capital dotted I has two characters in lower case.
    products = spark.sql("select * from values (1L, 'Blue Mug', 1D), (2L, 'İİ', 1D), (3L, 'Mug_\\n', 1D), (4L, 'x', 1D) as t(id, name, price)")
    categories = spark.sql("select * from values (1L, 'Kitchen'), (2L, ''), (3L, 'Kids'), (4L, 'Empty') as t(id, name)")
    links = spark.sql("select * from values (1L, 1L, 1L), (2L, 1L, 1L), (3L, 1L, 3L), (4L, 2L, 2L), (5L, 3L, 3L), (6L, 9L, 4L) as t(id, product_id, category_id)")
    terms = [None, "mug", "MUG%", "___", "%", "_\n", "", "i", "k_"]
    searches = list(enumerate((n, c) for n in terms for c in terms))
    bodies = [(i, json.dumps({k: v for k, v in zip(("name", "category"), pair) if v is not None})) for i, pair in searches]
    got = search_hits.search_request_hits(spark.createDataFrame(bodies, "seq long, body string"), products, links, categories).collect()
    names, kinds = ({r.id: r.name for r in t.collect()} for t in (products, categories))
    edges = {(r.product_id, r.category_id) for r in links.collect() if r.product_id in names}

    def matches(text, term):
        parts = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in (term or "").lower())
        return re.search(parts, text.lower(), re.DOTALL) is not None

    for r in got:
        p = {i for i in names if matches(names[i], r.name)}
        k = {i for i in kinds if matches(kinds[i], r.category)}
        found = len(p if r.category is None else {a for a, b in edges if a in p and b in k})
        held = len(k if r.name is None else {b for a, b in edges if a in p and b in k})
        assert (r.products, r.categories) == (found, held), r
    assert len(got) == len(searches)
