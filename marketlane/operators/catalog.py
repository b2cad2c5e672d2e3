"""Catalog ingest: parse upload lines, judge them, and load accepted uploads.

An upload is a set of lines ``categories,name,price`` (categories separated by
``|``; no header, quoting or trimming). It is loaded all-or-nothing: any bad
line rejects it. Uploads apply in ``upload_id`` order, so a name added by an
accepted upload makes a later upload that repeats it fail.
"""

from __future__ import annotations

from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import left_join_present, with_totals
from marketlane.functions.ordering import in_ranges, number_rows, running, unranged
from marketlane.functions.text import float_literal
from marketlane.sources.tables import one_per_key
from marketlane.session import fixed

BAD_FIELD_COUNT = "Incorrect number of values on line %d."
BAD_PRICE = "Incorrect price on line %d."
NAME_TAKEN = "Product %s already exists."

#: Names shared between uploads that one task settles in upload order.
SLICE_NAMES = 100_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); repeated export rows are copies."""
    return one_per_key(lines, ["upload_id", "line_no"])


def parse_catalog(lines: DataFrame) -> DataFrame:
    """``(upload_id, line_no, n_fields, categories, name, price)`` for every line.

    ``n_fields`` counts comma-separated fields, empty ones included. Only a
    three-field line gets categories (split on every pipe), a name and a price
    (NULL unless the third field is a floating-point literal).
    """
    fields = F.split(F.col("line"), ",", -1)
    three = F.size(fields) == 3
    return lines.select(
        "upload_id",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        F.when(three, F.split(F.get(fields, 0), r"\|", -1)).alias("categories"),
        F.when(three, F.get(fields, 1)).alias("name"),
        F.when(three, float_literal(F.get(fields, 2))).alias("price"),
    )


def _passes_format() -> F.Column:
    price = F.col("price")
    return (F.col("n_fields") == 3) & price.isNotNull() & (price > 0)


def _format_error() -> F.Column:
    price = F.col("price")
    return F.when(F.col("n_fields") != 3, F.format_string(BAD_FIELD_COUNT, F.col("line_no"))).when(
        price.isNull() | (price <= 0), F.format_string(BAD_PRICE, F.col("line_no"))
    )


def _stored_names(products: DataFrame) -> DataFrame:
    return products.select("name").distinct().withColumn("_stored", F.lit(True))


def _first_line_per_name(parsed: DataFrame) -> DataFrame:
    """For lines passing the format rules: the lowest line_no per (upload, name)."""
    return (
        parsed.filter(_passes_format())
        .groupBy("upload_id", "name")
        .agg(F.min("line_no").alias("_first_line"))
    )


def line_verdicts(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """First broken rule of every line, judged within its own upload.

    Rules: not three fields; price not a positive number (NaN passes); name
    already stored or on a lower line of the same upload that passed the two
    format rules.
    """
    judged = left_join_present(
        left_join_present(parsed, _stored_names(products), ["name"]),
        _first_line_per_name(parsed),
        ["upload_id", "name"],
    )
    taken = F.col("_stored").isNotNull() | (F.col("line_no") > F.col("_first_line"))
    error = F.coalesce(
        _format_error(), F.when(taken, F.format_string(NAME_TAKEN, F.col("name")))
    )
    return judged.select("upload_id", "line_no", error.alias("error"))


class CatalogLoad:
    """Outcome of loading uploads: one summary row per upload and the next tables.

    New ids are assigned only when the new rows are asked for, so a job that
    needs just the per-upload summary does no numbering.
    """

    def __init__(self, uploads: DataFrame, good: DataFrame, tokens: DataFrame, first_seen: DataFrame,
                 products: DataFrame, categories: DataFrame, links: DataFrame):
        self.uploads = uploads
        self._good, self._tokens, self._first_seen = good, tokens, first_seen
        self._products, self._categories, self._links = products, categories, links

    @cached_property
    def new_categories(self) -> DataFrame:
        """Tokens not stored yet, numbered after the largest id by first appearance."""
        base = self._categories.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
        numbered = number_rows(
            with_totals(self._first_seen, base),
            ["_first.upload_id", "_first.line_no", "_first.pos"],
            "id",
            F.col("_base") + 1,
        )
        return numbered.select("id", F.col("category").alias("name"))

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        base = self._products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
        return number_rows(
            with_totals(self._good.select("upload_id", "line_no", "name", "price"), base),
            ["upload_id", "line_no"],
            "id",
            F.col("_base") + 1,
        )

    @cached_property
    def new_products(self) -> DataFrame:
        """One product per accepted line, numbered in (upload_id, line_no) order."""
        return self._numbered_lines.select("id", "name", "price")

    @cached_property
    def new_links(self) -> DataFrame:
        """One link per category token, to the product of its line."""
        cat_ids = (
            self._categories.select("id", "name")
            .unionByName(self.new_categories)
            .groupBy(F.col("name").alias("category"))
            .agg(F.min("id").alias("category_id"))
        )
        base = self._links.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
        product_ids = self._numbered_lines.select("upload_id", "line_no", F.col("id").alias("product_id"))
        token_links = self._tokens.join(product_ids, ["upload_id", "line_no"]).join(cat_ids, "category")
        return number_rows(
            with_totals(token_links, base), ["upload_id", "line_no", "pos"], "id", F.col("_base") + 1
        ).select("id", "product_id", "category_id")

    @property
    def products(self) -> DataFrame:
        return self._products.select("id", "name", "price").unionByName(self.new_products)

    @property
    def categories(self) -> DataFrame:
        return self._categories.select("id", "name").unionByName(self.new_categories)

    @property
    def links(self) -> DataFrame:
        return self._links.select("id", "product_id", "category_id").unionByName(self.new_links)


def _settle(names: pd.DataFrame) -> pd.DataFrame:
    """``(upload_id, verdict)`` of a slice's uploads, taken in order: A (accepted), R (rejected) or U (undecided).

    ``names`` has one row per upload and name: ``taken`` by an earlier accepted
    upload, or ``waits`` for an earlier undecided one outside the slice.
    """
    accepted: set[str] = set()
    undecided: set[str] = set()
    out = []
    for upload, own in names.groupby("upload_id"):
        if own["taken"].any() or not accepted.isdisjoint(own["name"]):
            out.append((upload, "R"))
        elif own["waits"].any() or not undecided.isdisjoint(own["name"]):
            undecided.update(own["name"])
            out.append((upload, "U"))
        else:
            accepted.update(own["name"])
            out.append((upload, "A"))
    return pd.DataFrame(out, columns=["upload_id", "verdict"])


def _slices(names: DataFrame, undecided: DataFrame) -> DataFrame:
    """``(upload_id, slice)``: runs of undecided uploads with about ``SLICE_NAMES`` names; uploads with more stand alone."""
    sizes = names.join(undecided, "upload_id", "left_semi").groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
    small = in_ranges(sizes.filter(F.col("_n") <= SLICE_NAMES), ["upload_id"])
    before = unranged(running(small, [], ["upload_id"], sums={"_before": F.col("_n")}))
    return before.select("upload_id", F.floor(F.col("_before") / SLICE_NAMES).alias("slice"))


def _accepted_uploads(parsed: DataFrame, intrinsic: DataFrame) -> DataFrame:
    """``(upload_id)`` of uploads accepted when applied in upload_id order.

    An upload without an error of its own is accepted unless one of its names
    was added by an earlier accepted upload. The earliest undecided upload is
    always decidable, so repeating the rule below until nothing is undecided
    terminates; each round needs only per-name minimums, never pairs of uploads.
    Usually the first round decides everything. Where uploads hang together in
    long chains, each further round settles whole slices of them in order, so
    the number of rounds follows the number of slices and not the length of a chain.
    """
    clean = intrinsic.filter(F.col("error").isNull()).select("upload_id")
    names = fixed(parsed.join(clean, "upload_id", "left_semi").select("upload_id", "name").distinct())
    state = clean.select("upload_id", F.lit("U").alias("state"), F.lit(None).cast("long").alias("slice"))
    upload, own_slice, undecided = F.col("upload_id"), F.col("slice"), F.col("state") == "U"
    sliced = False
    while True:
        live = names.join(state, "upload_id")
        per_name = live.groupBy("name").agg(
            F.min(F.when(F.col("state") == "A", upload)).alias("first_accepted"),
            F.min(F.when(undecided, upload)).alias("first_undecided"),
            F.min(F.when(undecided & own_slice.isNull(), upload)).alias("first_alone"),
            F.min(F.when(undecided, own_slice)).alias("first_slice"),
        )
        outside = F.coalesce(F.col("first_alone") < upload, F.lit(False)) | (F.col("first_slice") < own_slice)
        judged = live.filter(undecided).join(per_name, "name").select(
            "upload_id", "name", "slice",
            F.coalesce(F.col("first_accepted") < upload, F.lit(False)).alias("taken"),
            F.when(own_slice.isNull(), F.col("first_undecided") < upload).otherwise(outside).alias("waits"),
        )
        verdicts = judged.filter(own_slice.isNull()).groupBy("upload_id").agg(
            F.when(F.bool_or("taken"), "R").when(F.bool_or("waits"), "U").otherwise("A").alias("verdict")
        )
        if sliced:
            settled = judged.filter(own_slice.isNotNull()).groupBy("slice").applyInPandas(_settle, "upload_id long, verdict string")
            verdicts = verdicts.unionByName(settled)
        # An upload whose names nobody else claims any more has no verdict to wait for.
        verdict = F.when(undecided, F.coalesce("verdict", F.lit("A"))).otherwise(F.col("state"))
        state = state.join(verdicts, "upload_id", "left").select("upload_id", verdict.alias("state"), "slice")
        state = fixed(state.filter(F.col("state") != "R"))
        if state.filter(undecided).isEmpty():
            return state.select("upload_id")
        if not sliced:
            shared = names.join(state, "upload_id").groupBy("name").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
            names = fixed(names.join(shared, "name", "left_semi").join(state, "upload_id", "left_semi"))
            state = fixed(state.drop("slice").join(_slices(names, state.filter(undecided)), "upload_id", "left"))
            sliced = True


def load_uploads(
    lines: DataFrame, products: DataFrame, categories: DataFrame, links: DataFrame
) -> CatalogLoad:
    """Validate every upload all-or-nothing and load the accepted ones.

    New categories get ids after the largest stored id in order of first
    appearance (upload_id, line_no, position on the line); new products get ids
    in (upload_id, line_no) order; one link per category token, repeats kept.
    """
    parsed = fixed(parse_catalog(distinct_lines(lines)))
    within = line_verdicts(parsed, products)
    intrinsic = (
        within.filter(F.col("error").isNotNull())
        .groupBy("upload_id")
        .agg(F.min_by("error", "line_no").alias("error"))
        .join(parsed.select("upload_id").distinct(), "upload_id", "right")
    )
    accepted = _accepted_uploads(parsed, intrinsic).withColumn("accepted", F.lit(True))

    # Names taken by an earlier accepted upload decide the error of the rest.
    first_accepted = (
        parsed.join(accepted, "upload_id")
        .groupBy("name")
        .agg(F.min("upload_id").alias("_first_upload"))
    )
    taken_earlier = left_join_present(parsed, first_accepted, ["name"]).select(
        "upload_id",
        "line_no",
        F.when(
            F.col("_first_upload") < F.col("upload_id"), F.format_string(NAME_TAKEN, F.col("name"))
        ).alias("_cross"),
    )
    line_errors = within.join(taken_earlier, ["upload_id", "line_no"]).select(
        "upload_id",
        "line_no",
        # A name already taken gives the same message whichever rule caught it.
        F.coalesce(F.col("error"), F.col("_cross")).alias("error"),
    )
    first_error = (
        line_errors.filter(F.col("error").isNotNull())
        .groupBy("upload_id")
        .agg(F.min_by("error", "line_no").alias("error"))
    )

    good = parsed.join(accepted.select("upload_id"), "upload_id", "left_semi")
    tokens = good.select(
        "upload_id", "line_no", F.posexplode("categories").alias("pos", "category")
    )

    # Categories: tokens whose exact text is not stored yet, once each.
    stored_cats = categories.select(F.col("name").alias("category"))
    fresh = tokens.join(stored_cats, "category", "left_anti")
    first_seen = fresh.groupBy("category").agg(
        F.min(F.struct("upload_id", "line_no", "pos")).alias("_first")
    )
    categories_added = first_seen.groupBy(F.col("_first.upload_id").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("categories_added")
    )

    per_upload = parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.size("categories"), F.lit(0))).alias("_tokens"),
    )
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    uploads = (
        per_upload.join(accepted, "upload_id", "left")
        .join(first_error, "upload_id", "left")
        .join(categories_added, "upload_id", "left")
        .select(
            "upload_id",
            ok.alias("accepted"),
            F.when(~ok, F.col("error")).alias("error"),
            F.col("lines").cast("long"),
            F.when(ok, F.col("lines")).otherwise(0).cast("long").alias("products_added"),
            F.when(ok, F.coalesce("categories_added", F.lit(0))).otherwise(0).cast("long").alias(
                "categories_added"
            ),
            F.when(ok, F.col("_tokens")).otherwise(0).cast("long").alias("links_added"),
        )
    )
    return CatalogLoad(uploads, good, tokens, first_seen, products, categories, links)


def export_lines(catalog: DataFrame) -> DataFrame:
    """``(id, line, reason)`` for every product of ``catalog`` (see ``search.product_catalog``): its upload line, or why it has none.

    An upload line cannot hold a separator in a name, and no upload takes a
    product without a positive price or a name twice: the lowest id keeps it.
    """
    name, names = F.col("name"), F.col("categories")
    reason = (
        F.when(F.size(names) == 0, "No category.")
        .when(name.rlike("[,\n]"), "Separator in the name.")
        .when(F.exists(names, lambda c: c.rlike("[,|\n]")), "Separator in a category.")
        .when(F.col("price") <= 0, "Price not positive.")
    )
    judged = catalog.select("id", "name", F.concat_ws(",", F.concat_ws("|", names), name, F.col("price").cast("string")).alias("line"), reason.alias("reason"))
    repeated = judged.filter(F.col("reason").isNull()).groupBy("name").agg(F.min("id").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    reason = F.coalesce("reason", F.when(F.col("id") > F.col("_kept"), "Name taken by an earlier product."))
    return judged.join(repeated, "name", "left").select("id", F.when(reason.isNull(), F.col("line")).alias("line"), reason.alias("reason"))
