"""Quality rules as weak votes: expectation-maximisation weighs them, a posterior probability decides."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.session import fixed

#: Text measures, each computed once per text inside its row. ``w`` are the words, ``lines`` the lines with a word.
#: A window of five words is known by its hash ``h``. If any repeats, hashes are shifted left to make room for the
#: window's place, so that equal windows are neighbours once sorted; ``spread`` counts the words that they cover.
_MEASURES = r"""
element_at(transform(array(struct(
    array_remove(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), '') as w,
    filter(split(coalesce({text}, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') as lines
)), t -> named_struct(
    'n_words', cast(size(t.w) as bigint),
    'word_chars', cast(char_length(array_join(t.w, '')) as bigint),
    'n_symbols', cast(regexp_count(coalesce({text}, ''), '[#*$%&|<>]') as bigint),
    'n_capitals', cast(regexp_count(coalesce({text}, ''), '\\p{{Lu}}') as bigint),
    'n_lines', cast(size(t.lines) as bigint),
    'n_dup_lines', cast(size(t.lines) - size(array_distinct(t.lines)) as bigint),
    'n_repeat_words', element_at(transform(array(if(size(t.w) < 5, array(), transform(sequence(0, size(t.w) - 5), i ->
        xxhash64(get(t.w, i), get(t.w, i + 1), get(t.w, i + 2), get(t.w, i + 3), get(t.w, i + 4))))), h ->
        if(size(array_distinct(h)) = size(h), 0L, element_at(transform(array(length(bin(size(h)))), room ->
            element_at(transform(array(sort_array(transform(h, (x, i) -> shiftleft(x, room) | i))), s ->
                aggregate(
                    sort_array(transform(
                        filter(s, (x, k) ->
                            shiftrightunsigned(x ^ get(s, k - 1), room) = 0 or shiftrightunsigned(x ^ get(s, k + 1), room) = 0),
                        x -> x & (shiftleft(1L, room) - 1))),
                    named_struct('spread', 0L, 'end', 0L),
                    (a, i) -> named_struct('spread', a.spread + i + 5 - greatest(i, a.end), 'end', i + 5),
                    a -> a.spread)
            ), 1)), 1))), 1)
)), 1)
"""

def _share(m: Column, part: str, whole: str) -> Column:
    return F.try_divide(m[part], m[whole])


#: Rule, its measure, votes good up to, mildly bad from and severely bad from; between the first two it abstains.
RULES = (
    ("few_symbols", lambda m: _share(m, "n_symbols", "n_words"), 0.02, 0.05, 0.2),
    ("few_capitals", lambda m: _share(m, "n_capitals", "word_chars"), 0.15, 0.25, 0.5),
    ("few_repeated_lines", lambda m: F.greatest(_share(m, "n_dup_lines", "n_lines") - F.try_divide(F.lit(2), m["n_lines"]), F.lit(0)), 0.05, 0.1, 0.3),
    ("few_repeated_words", lambda m: _share(m, "n_repeat_words", "n_words"), 0.05, 0.1, 0.3),
    ("usual_word_length", lambda m: F.abs(_share(m, "word_chars", "n_words") - 6), 2.5, 3.5, 5.0),
    ("enough_words", lambda m: F.try_divide(F.lit(10), m["n_words"]), 0.5, 0.8, 1.05),
)
GOOD, MILD, SEVERE = 1, -1, -2


def measures(text: str = "text") -> Column:
    """Struct of counts over the whole text in column ``text``; a null text counts as empty."""
    return F.expr(_MEASURES.format(text=f"`{text}`"))


def base_failed(m: Column) -> Column:
    """Under ten words, or more than a fifth of the words in repeated five-word windows; ``m`` is the measures' struct."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def votes(m: Column) -> list[Column]:
    """``GOOD``, ``MILD``, ``SEVERE`` or 0 (abstains) for each rule; a text without words gets only abstentions."""
    return [
        F.when(measure(m) <= good, GOOD).when(measure(m) >= severe, SEVERE).when(measure(m) >= mild, MILD).otherwise(0)
        for _, measure, good, mild, severe in RULES
    ]


#: What a severe vote adds to the log odds: more than the highest prior and the good votes of all other rules can.
_SEVERE_WEIGHT = -20.0


@dataclass(frozen=True)
class VoteModel:
    """Log odds of a good text before any vote, and what each rule's good and mildly bad vote add to them."""

    prior: float
    weights: tuple[tuple[float, float], ...]

    def posterior(self, cast: list[Column]) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(self.prior)
        for vote, (good, mild) in zip(cast, self.weights, strict=True):
            odds = odds + F.when(vote == GOOD, good).when(vote == MILD, mild).when(vote == SEVERE, _SEVERE_WEIGHT).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


#: Expectation: ``g``, the probability that the rows with votes ``c.v`` are good under the model ``p``.
_CHANCE = f"""
1 / (1 + exp(-p.prior - aggregate(zip_with(c.v, p.weights, (x, w) ->
    case x when {GOOD} then w.good when {MILD} then w.mild when {SEVERE} then {_SEVERE_WEIGHT}D else 0D end), 0D, (a, b) -> a + b)))
"""
#: Rows with a good and with a mild vote on each rule, weighted by their chance to be good texts or bad ones.
_COUNTS = f"""
aggregate(
    transform(seen, c -> struct(c.v as v, c.n as n, {_CHANCE} as g)),
    struct(0D as good, 0D as rows, array_repeat(struct(0D as yes, 0D as mild, 0D as bad_yes, 0D as bad_mild), {len(RULES)}) as each),
    (s, c) -> struct(s.good + c.n * c.g as good, s.rows + c.n as rows, zip_with(s.each, c.v, (e, x) -> struct(
        e.yes + if(x = {GOOD}, c.n * c.g, 0D) as yes, e.mild + if(x = {MILD}, c.n * c.g, 0D) as mild,
        e.bad_yes + if(x = {GOOD}, c.n * (1 - c.g), 0D) as bad_yes, e.bad_mild + if(x = {MILD}, c.n * (1 - c.g), 0D) as bad_mild)) as each))
"""
#: Maximisation: the share of good texts, and how much likelier each vote is on a good text than on a bad one.
#: Ten imagined texts of each kind keep a rule that hardly votes near its first weights. A good vote always speaks for a
#: text, as bad texts break more rules than others do; otherwise flawless texts could pass for either kind.
_LEAST_GOOD = 0.3
_MODEL = f"""
struct(
    ln(least(0.95D, greatest(0.5D, s.good / s.rows)) / (1 - least(0.95D, greatest(0.5D, s.good / s.rows)))) as prior,
    transform(s.each, e -> struct(
        greatest({_LEAST_GOOD}D, ln((e.yes + 9.5D) / (e.yes + e.mild + 10) / ((e.bad_yes + 7) / (e.bad_yes + e.bad_mild + 10)))) as good,
        ln((e.mild + 0.5D) / (e.yes + e.mild + 10) / ((e.bad_mild + 3) / (e.bad_yes + e.bad_mild + 10))) as mild)) as weights)
"""
_START = VoteModel(math.log(9), tuple((math.log(0.95 / 0.7), math.log(0.05 / 0.3)) for _ in RULES))


def fit(measured: DataFrame, m: str, rounds: int = 12) -> VoteModel:
    """Estimate how far each rule's votes can be trusted by expectation-maximisation over all rows.

    Rows are first counted by their votes, of which there are at most
    ``4 ** len(RULES)`` = 4,096 combinations; those counts then fit one row. A
    severe vote always rejects a text, however rare or common such texts are,
    and so shows which texts are bad. What a mild vote weighs follows from how
    often it falls on those and on the others.
    """
    counts = measured.groupBy(F.array(*votes(F.col(m))).alias("v")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    weights = ", ".join(f"struct({good}D as good, {mild}D as mild)" for good, mild in _START.weights)
    start = f"struct({_START.prior}D as prior, array({weights}) as weights)"
    fitted = F.expr(f"aggregate(sequence(1, {rounds}), {start}, (p, _) -> element_at(transform(array({_COUNTS}), s -> {_MODEL}), 1))")
    found = counts.agg(F.collect_list(F.struct("v", "n")).alias("seen")).filter("size(seen) > 0").select(fitted.alias("p")).first()
    return VoteModel(found["p"]["prior"], tuple((w["good"], w["mild"]) for w in found["p"]["weights"])) if found else _START


def is_kept(m: Column, model: VoteModel) -> Column:
    """Whether a text with the measures ``m`` passes the base rules and is more likely good than bad."""
    return ~base_failed(m) & (model.posterior(votes(m)) >= 0.5)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    Null and empty texts have no words and fail. Repeated rows are judged
    each; other columns are ignored. The texts are read once: their counts are
    checkpointed, and both the model and the verdicts come from those.
    """
    measured = fixed(docs.select("doc_id", measures().alias("_m")))
    m, model = F.col("_m"), fit(measured, "_m")
    verdicts = base_failed(m).alias("base_failed"), is_kept(m, model).alias("kept"), model.posterior(votes(m)).alias("posterior")
    return measured.select("doc_id", "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines", "_m.n_repeat_words", *verdicts)


def good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    Texts are measured twice, for the model and for the verdict, so that no copy of them is written in between.
    """
    model = fit(fixed(docs.select(measures().alias("_m"))), "_m")
    return docs.filter(F.exists(F.array(measures()), lambda m: is_kept(m, model)))
