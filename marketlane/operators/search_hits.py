"""Answer sizes of logged searches, with LIKE matching driven by the substrings that are searched for.

A term matches text when ``lower(text) LIKE lower('%' || term || '%')`` (``%``
and ``_`` in the term are wildcards). Matching every distinct term against
every product would be a cross join. Instead each term is reduced to its
longest literal run (its *key*); any match contains the key. Texts are listed
under those of their substrings that may be a key, an equi-join on the key
gives the candidates, and the exact LIKE test filters them. A text is thus met
only by terms whose whole key it contains, however many terms and texts there are.

A term without any literal character (empty, or only wildcards) matches
exactly the texts with at least as many characters as it has ``_``. Such
terms are never paired with texts: they become length thresholds, counted
from histograms.

For one search (name term n, category term c):
products = |{p : p matches n} ∩ {p : p has a category matching c}| and
categories = |{k : k matches c} ∩ {k : k holds a product matching n}|.
Both have the same shape, so one counting routine serves both, with each
member carrying two lengths: its own name's, and the longest name on the
other side of its links (for the threshold form of the second set). It goes
through the members once and counts every combination of terms that a member
meets, instead of going through a term's members for every pair it occurs in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.jsonbody import parse_body, string_field
from marketlane.functions.text import like_contains_col
from marketlane.session import fixed

# Keys are cut to this length, so that a text has a bounded number of them per character.
KEY_LENGTH = 32
# Lengths of the beginnings by which texts are searched for keys, and the number of slots that beginnings are hashed to.
BEGINNINGS = (1, 2, 3, 6)
SLOTS = 1 << 16


def _slot(beginning: Column) -> Column:
    return F.pmod(F.xxhash64(beginning), F.lit(SLOTS)).cast("int")


def text_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``(text_id, text, key)``: each text's distinct substrings that may be one of ``keys``, and all those that are.

    A table of slots tells which lengths the keys with a certain beginning
    have. It never has more than ``SLOTS`` rows, so it is broadcast.
    """
    size = F.char_length("key")
    beginning = F.lit(BEGINNINGS[0])
    for length in BEGINNINGS[1:]:
        beginning = F.when(size >= length, length).otherwise(beginning)
    slots = keys.groupBy(
        _slot(F.substring("key", F.lit(1), beginning)).alias("slot"), beginning.alias("beginning")
    ).agg(F.collect_set(size).alias("sizes"))
    low = texts.select("text_id", "text", F.lower("text").alias("_low")).filter(F.char_length("_low") > 0)
    places = low.select("*", F.explode(F.sequence(F.lit(1), F.char_length("_low"))).alias("_at")).select(
        "*", F.explode(F.array(*[F.lit(length) for length in BEGINNINGS])).alias("beginning")
    )
    found = places.withColumn("slot", _slot(F.substring("_low", F.col("_at"), F.col("beginning")))).join(
        F.broadcast(slots), ["slot", "beginning"]
    )
    return (
        found.select("text_id", "text", "_low", "_at", F.explode("sizes").alias("_size"))
        .filter(F.col("_at") + F.col("_size") <= F.char_length("_low") + 1)
        .withColumn("key", F.substring("_low", F.col("_at"), F.col("_size")))
        .filter(F.instr("_low", F.col("key")) == F.col("_at"))
        .select("text_id", "text", "key")
    )


def term_keys(terms: DataFrame) -> DataFrame:
    """``(term, key)``: the longest literal run of each lower-cased term."""
    runs = F.split(F.lower(F.col("term")), "[%_]", -1)
    longest = F.aggregate(
        runs, F.lit(""), lambda acc, r: F.when(F.char_length(r) > F.char_length(acc), r).otherwise(acc)
    )
    return terms.select("term", longest.alias("key"))


def like_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``(term, text_id)`` for every term with a literal key and every text it matches."""
    keyed = term_keys(terms).filter(F.char_length("key") > 0).select("term", F.substring("key", 1, KEY_LENGTH).alias("key"))
    keyed = fixed(keyed)
    matches = (F.lower("term") == F.col("key")) | like_contains_col(F.col("text"), F.col("term"))
    return text_keys(texts, keyed).join(keyed, "key").filter(matches).select("term", "text_id")


def search_parameters(requests: DataFrame) -> DataFrame:
    """``(seq, name, category)``: the string values of a search body's two keys."""
    body = F.col("_v")
    return requests.withColumn("_v", parse_body(F.col("body"))).select(
        "seq", string_field(body, "name").alias("name"), string_field(body, "category").alias("category")
    )


def search_pattern(term: Column) -> Column:
    """The shortest term that matches the same texts: in lower case, without ``%`` at its ends or among wildcards only."""
    low = F.lower(term)
    return F.when(low.rlike(r"^[%_]*\z"), F.replace(low, F.lit("%"), F.lit(""))).otherwise(F.btrim(low, F.lit("%")))


def _count_intersections(pairs: DataFrame, first_sets: DataFrame, second_sets: DataFrame, members: DataFrame) -> DataFrame:
    """``(t1, t2, n)``: members in set(t1) ∩ set(t2) for every pair of patterns that has any.

    ``pairs`` has t1 and t2 (either may be NULL = no condition). ``first_sets``
    (t1, member) and ``second_sets`` (t2, member) list members of literal
    patterns. ``members`` has (member, len1, len2): a t1 of ``_`` only holds
    the members with len1 >= its length, and likewise for t2 with len2.
    """
    first = first_sets.select("member", F.col("t1").alias("k1"), F.lit(None).cast("int").alias("len1")).unionByName(
        members.select("member", F.lit(None).cast("string").alias("k1"), "len1")
    )
    second = second_sets.select("member", F.col("t2").alias("k2"), F.lit(None).cast("int").alias("len2")).unionByName(
        members.select("member", F.lit(None).cast("string").alias("k2"), "len2")
    )
    counts = first.join(second, "member").groupBy("k1", "len1", "k2", "len2").agg(F.count(F.lit(1)).alias("_c"))

    def holds(term: str, key: str, length: str) -> Column:
        literal = F.when(~F.col(term).rlike(r"^_*\z"), F.col(term))
        return literal.eqNullSafe(F.col(key)) & (
            F.col(term).isNull() | F.col(key).isNotNull() | (F.col(length) >= F.char_length(term))
        )

    matched = holds("t1", "k1", "len1") & holds("t2", "k2", "len2")
    return pairs.join(counts, matched).groupBy("t1", "t2").agg(F.sum("_c").alias("n"))


def search_request_hits(
    requests: DataFrame, products: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per search request: its name and category terms, and how many products and
    categories the search returns for them."""
    params = fixed(
        search_parameters(requests).select(
            "*", search_pattern(F.col("name")).alias("_name"), search_pattern(F.col("category")).alias("_category")
        )
    )
    pairs = params.select("_name", "_category").distinct()

    def hits(column: str, table: DataFrame) -> DataFrame:
        terms = pairs.select(F.col(column).alias("term")).filter("term IS NOT NULL").distinct()
        return fixed(like_matches(terms, table.select(F.col("id").alias("text_id"), F.col("name").alias("text"))))

    product_hits = hits("_name", products).select(F.col("term").alias("name"), F.col("text_id").alias("product_id"))
    category_hits = hits("_category", categories).select(F.col("term").alias("category"), F.col("text_id").alias("category_id"))

    prod_len = products.select(F.col("id").alias("product_id"), F.char_length(F.lower("name")).alias("plen"))
    cat_len = categories.select(F.col("id").alias("category_id"), F.char_length(F.lower("name")).alias("clen"))
    linked = fixed(links.select("product_id", "category_id").distinct().join(prod_len, "product_id").join(cat_len, "category_id"))
    # Longest category name of each product, longest product name of each category.
    longest_cat = linked.groupBy("product_id").agg(F.max("clen").alias("len2"))
    longest_prod = linked.groupBy("category_id").agg(F.max("plen").alias("len2"))

    # Terms of each literal category reach products through links, and vice versa.
    holders = category_hits.join(linked, "category_id").select(F.col("category").alias("t2"), F.col("product_id").alias("member"))
    reached = product_hits.join(linked, "product_id").select(F.col("name").alias("t2"), F.col("category_id").alias("member"))

    product_counts = _count_intersections(
        pairs.select(F.col("_name").alias("t1"), F.col("_category").alias("t2")),
        product_hits.select(F.col("name").alias("t1"), F.col("product_id").alias("member")),
        holders.distinct(),
        prod_len.join(longest_cat, "product_id", "left").select(
            F.col("product_id").alias("member"), F.col("plen").alias("len1"), "len2"
        ),
    ).select(F.col("t1").alias("_n"), F.col("t2").alias("_c"), F.col("n").alias("products"), F.lit(0).alias("categories"))
    category_counts = _count_intersections(
        pairs.select(F.col("_category").alias("t1"), F.col("_name").alias("t2")),
        category_hits.select(F.col("category").alias("t1"), F.col("category_id").alias("member")),
        reached.distinct(),
        cat_len.join(longest_prod, "category_id", "left").select(
            F.col("category_id").alias("member"), F.col("clen").alias("len1"), "len2"
        ),
    ).select(F.col("t2").alias("_n"), F.col("t1").alias("_c"), F.lit(0).alias("products"), F.col("n").alias("categories"))
    counts = product_counts.unionByName(category_counts).groupBy("_n", "_c").agg(
        F.sum("products").alias("products"), F.sum("categories").alias("categories")
    )
    same_pair = F.col("_name").eqNullSafe(F.col("_n")) & F.col("_category").eqNullSafe(F.col("_c"))
    return params.join(counts, same_pair, "left").select(
        "seq", "name", "category", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("products", "categories")]
    )


def zero_result_searches(hits: DataFrame) -> DataFrame:
    """Parameter pairs whose search returned no products, with how often they were asked."""
    return hits.filter(F.col("products") == 0).groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("requests")
    )
