"""URL filtering: host and path rules first, then a ratio of character language models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions.common import with_totals

#: What the models see of a URL: letters, 0 for any digit, ? for anything else, ^ before the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?^"
_N = len(ALPHABET)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null.

    A rule such as ``example.net/en/`` fits its host and all subdomains, for
    paths that start with ``/en/``.
    """

    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    cases = [F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))) for verdict, rule in longest_first]
    return F.coalesce(*cases)


def _codes(address: Column) -> Column:
    """The address as numbers below ``_N``, after two start signs."""
    shown = F.regexp_replace(F.regexp_replace(F.lower(address), "[0-9]", "0"), r"[^a-z0./\-_]", "?")
    return F.transform(F.split(F.concat(F.lit("^^"), shown), ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _trigrams(address: Column) -> Column:
    """A number below ``_N ** 3`` for each character with the two before it."""
    codes = F.transform(F.array(_codes(address)), lambda c: F.transform(
        F.slice(c, F.lit(3), F.size(c)),
        lambda last, i: F.get(c, i) * (_N * _N) + F.get(c, i + 1) * _N + last,
    ))
    return F.element_at(codes, 1)


def log_ratios(addresses: DataFrame, strength: float = 2.0) -> DataFrame:
    """One row with ``ratios``: for every trigram, log P(character | accepted) - log P(character | rejected).

    ``addresses`` has ``address`` and ``accepted``. A character's probability
    after two characters is smoothed with that after one, and this with its
    overall share, so contexts that were seen more count more. The table of
    trigrams has ``len(ALPHABET) ** 3`` = 35,937 rows at any size of input.
    """
    seen = addresses.select("accepted", F.explode(_trigrams(F.col("address"))).alias("code"))
    counts = seen.groupBy("code").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    table = addresses.sparkSession.range(_N**3).withColumnRenamed("id", "code").join(counts, "code", "left").fillna(0)
    last, middle, first = F.col("code") % _N, F.floor(F.col("code") / _N) % _N, F.floor(F.col("code") / (_N * _N))
    table = table.select("code", "yes", "no", last.alias("c"), middle.alias("b"), first.alias("a"))
    orders = [(["c"], []), (["c", "b"], ["b"]), (["c", "b", "a"], ["b", "a"])]
    for side in ("yes", "no"):
        chance: Column = F.lit(1.0 / _N)
        for k, (gram, context) in enumerate(orders):
            together = F.sum(side).over(Window.partitionBy(*gram))
            before = F.sum(side).over(Window.partitionBy(*(context or [F.lit(0)])))
            table = table.withColumn(f"_{side}{k}", (together + strength * chance) / (before + strength))
            chance = F.col(f"_{side}{k}")
        table = table.withColumn(f"_{side}", chance)
    pair = F.struct("code", (F.log("_yes") - F.log("_no")).alias("ratio"))
    return table.agg(F.transform(F.array_sort(F.collect_list(pair)), lambda p: p["ratio"]).alias("ratios"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected rows of ``scored`` (score, accepted), by mean recall.

    Scores are compared in steps of 0.01. Without rows of both kinds it is 0.
    """
    bins = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    up = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    below = bins.select(
        "score",
        (F.coalesce(F.sum("no").over(up), F.lit(0)) / F.nullif(F.sum("no").over(every), F.lit(0))).alias("caught"),
        (F.coalesce(F.sum("yes").over(up), F.lit(0)) / F.nullif(F.sum("yes").over(every), F.lit(0))).alias("lost"),
    )
    best = below.filter("caught is not null and lost is not null").orderBy(F.desc(F.col("caught") - F.col("lost")), "score").first()
    return float(best["score"]) - 0.005 if best and best["caught"] > best["lost"] else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages`` (page_id, url).

    ``rules`` are ("allow" or "block", "host/path") pairs; the longest that fits
    decides. The URLs that rules decide also train two character models,
    one of allowed and one of blocked addresses. Any other URL is allowed
    if the mean log ratio of the two over its characters reaches the threshold
    calibrated on the ruled URLs. Null and empty URLs score 0. Repeated rows
    are judged each; other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    address = F.concat("host", "path")
    ruled = parts.filter(F.col("_rule").isNotNull()).select(address.alias("address"), (F.col("_rule.verdict") == "allow").alias("accepted"))
    scored = with_totals(parts.withColumn("_codes", _trigrams(address)), log_ratios(ruled))
    total = F.aggregate("_codes", F.lit(0.0), lambda s, c: s + F.get(F.col("ratios"), c))
    scored = scored.withColumn("score", total / F.greatest(F.size("_codes"), F.lit(1)))
    threshold = calibrated_threshold(
        scored.filter(F.col("_rule").isNotNull()).select("score", (F.col("_rule.verdict") == "allow").alias("accepted"))
    )
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), by_model).alias("verdict"), "score",
    )
