"""From raw documents to packed training sequences, one stage after another.

Each stage takes all documents that the one before kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm import language_id, mixing, packing, quality_rules, shingle_join
from marketlane.llm.jobs import MIXTURE
from marketlane.llm.textbatch import held_out, stored
from marketlane.llm.tokens import default_vocabulary
from marketlane.session import scratch_path

#: A language that is less likely than this is as good as a guess.
LEAST_LANGUAGE_SCORE = 0.35
#: The columns of ``documents`` that stages read.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def whole_rows(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` on documents whose other columns have names that it cannot use itself; the result has the old names."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = docs.toDF(*[c if c in READ else f"other_column_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, hidden, sf_dir).select(*hidden.columns).toDF(*docs.columns)

    return run_stage


@whole_rows
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; a missing ``lang`` is filled in.

    Null texts and texts without letters go. Repeated rows are judged each; an empty table stays empty.
    """
    found = language_id.identify(docs, language_id.fit(docs, ~held_out(F.col("doc_id"))), docs.columns)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known & (F.col("familiar") >= language_id.LEAST_FAMILIAR)).withColumn("lang", F.coalesce("lang", "lang_pred"))


@whole_rows
def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted quality rules keep.

    Texts under ten words go, null ones included. Repeated rows are judged each; an empty table stays empty.
    """
    return quality_rules.good_texts(docs)


@whole_rows
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id.

    Of rows with the same id and text one stays. Texts without words are copies of nothing.
    """
    copies = shingle_join.link_documents(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


@whole_rows
def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose words come from sources, languages and topics in the target shares.

    Missing sources and languages count as others; rows with the same id and text are chosen together.
    """
    measured = mixing.with_topics(stored(mixing.described(docs, MIXTURE, docs.columns), "mixture"), MIXTURE)
    return mixing.with_choice(measured, mixing.keep_chances(measured, MIXTURE)).filter("chosen")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences; a null text has only its end token."""
    return packing.pack(docs, default_vocabulary(), remembered=250_000)  # earlier stages left their own data in the workers


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_text),
    ("n-gram Jaccard join", one_of_each),
    ("mixing sources to target weights", target_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written once, so later stages read it and not its plan."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
