"""Jobs over a folder of corpus tables: each applies one operator to its whole table and reports a row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm import hard_negatives, language_id, mixing, packing, quality_knn, quality_rules, shingle_join, token_counts, token_files, url_filter, vector_search, whitening
from marketlane.llm.textbatch import held_out
from marketlane.llm.tokens import default_vocabulary, vocabulary
from marketlane.session import fixed, scratch_path

#: Top-level and site rules for crawled pages.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: The largest source down to a quarter; of these four languages English half, the others alike. Further languages keep their share.
MIXTURE = mixing.Targets(source={"src0": 0.25}, lang={"en": 0.49, "de": 0.17, "fr": 0.17, "es": 0.17})


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_knn.fit(docs, _table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return quality_knn.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, then read back each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, default_vocabulary())
    return token_files.document_checksums(token_files.read_token_files(spark, path))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to allow, judged by their URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its cell, words, chance to be kept and whether it is, for the target mixture."""
    docs = _table(spark, tables_dir, "documents")
    measured = mixing.with_topics(fixed(mixing.described(docs, MIXTURE, ["doc_id"])), MIXTURE)
    return mixing.with_choice(measured, mixing.keep_chances(measured, MIXTURE)).select(
        "doc_id", F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic"),
        F.col("_tokens").alias("n_words"), "chance", "chosen",
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the weighted rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs, ~held_out(F.col("doc_id")))
    return language_id.identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "familiar")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    return packing.pack(_table(spark, tables_dir, "documents"), default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents"), words=3, threshold=0.9)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, in steps of 1/64, with how well the whole result is whitened.

    A row whose steps do not fit in 64 bits is left out; a ``deviation`` that does not fit is null.
    """
    table = _table(spark, tables_dir, "embeddings").filter(whitening.is_usable("embedding"))
    steps = table.select("vec_id", F.transform("embedding", lambda c: F.try_add(F.floor(64 * c.cast("double")), F.lit(1_000_000))).alias("steps"))
    model = whitening.fit(steps, "steps", most=32)
    sums = F.array(*[F.lit(total) for total in model.sums]).cast("array<bigint>")
    away = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(model.rows), x), total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    white = whitening.whiten(steps.withColumn("deviation", deviation), "steps", model, ["vec_id", "deviation"])
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_place")).alias("explained"), F.lit(whitening.identity_error(steps, "steps", model)).alias("identity_error"),
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of another label that lie close to every fiftieth vector, in steps of 1/256.

    Every seventh vector gets the next label, as if it were labelled wrongly.
    """
    table = _table(spark, tables_dir, "embeddings").filter(whitening.is_usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives.mine(table.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector")), F.col("id") % 50 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
