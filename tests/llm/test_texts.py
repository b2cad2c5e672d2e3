"""Language ID, quality scores and rules, mixing: against plain versions, held-out rows and odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm import language_id, mixing, quality_knn, quality_rules
from marketlane.llm.jobs import MIXTURE
from tests.llm import corpus


def test_network_names_the_language_of_unseen_texts(spark):
    train = [(corpus.prose(lang, 60, i), lang) for lang in ("en", "de", "fr") for i in range(40)]
    model = language_id.train(train, steps=150)
    rows = corpus.odd_texts() + [(None, "no id here")]
    found = language_id.identify(corpus.documents(spark, rows), model).collect()
    assert len(found) == len(rows)
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3)} == {"und"} and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == ["en", "de", "fr"][(r.doc_id - 20) % 3] for r in found if r.doc_id and r.doc_id >= 20)
    assert next(r.lang_pred for r in found if r.doc_id == 6) == "de"


def test_texts_in_no_known_language_look_unfamiliar(spark):
    model = language_id.train([(corpus.prose(lang, 60, i), lang) for lang in ("en", "de", "fr") for i in range(40)], steps=150)
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "Все люди рождаются свободными и равными.", "人人生而自由,在尊严和权利上一律平等。"]
    foreign.append(hashlib.sha512(b"made up for the test").hexdigest())
    rows = [*enumerate(foreign), *((20 + i, corpus.prose(["en", "de", "fr"][i % 3], 60, 500 + i)) for i in range(30))]
    found = language_id.identify(corpus.documents(spark, rows), model).collect()
    assert all(r.lang_pred != "und" for r in found if r.doc_id is not None)
    assert all(r.familiar < language_id.LEAST_FAMILIAR if r.doc_id < 20 else r.familiar > 0.7 for r in found)
    assert all(r.lang_pred == ["en", "de", "fr"][(r.doc_id - 20) % 3] for r in found if r.doc_id >= 20)


def test_neighbours_tell_symbols_from_prose(spark):
    good = [(corpus.prose("en", 80, i), 1) for i in range(60)]
    bad = [(corpus.prose("en", 80, i).replace(" ", "$$ %% "), 0) for i in range(60, 90)]
    learned = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate(good + bad)], "doc_id long, text string, quality int")
    model = quality_knn.fit(learned, learned, F.lit(True))
    rows = [(1, None), (2, ""), (3, "x"), (4, corpus.prose("en", 9000, 200)), (5, corpus.prose("en", 50, 201).replace(" ", "$$ %% "))]
    score = {r.doc_id: r.score for r in quality_knn.score(corpus.documents(spark, rows), model).collect()}
    assert score[4] > 0.9 and score[5] < 0.1 and score[1] == score[2] == score[3] == pytest.approx(2 / 3)


def test_measures_match_a_plain_count_and_bad_texts_go(spark):
    rows = corpus.odd_texts() + [(100 + i, corpus.prose("en", 60, i)) for i in range(40)]
    rows += [(200 + i, corpus.prose("en", 60, 90 + i).replace(" ", "### ")) for i in range(5)]
    found = quality_rules.quality_verdicts(corpus.documents(spark, rows)).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        n, *_, repeated = corpus.measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == corpus.measures(texts[r.doc_id])
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.base_failed and r.kept)
    assert all(r.kept == (r.doc_id < 200) for r in found if r.doc_id >= 100)


@pytest.mark.parametrize("share", [0.001, 0.01, 0.044, 0.1])
def test_texts_full_of_symbols_go_however_rare_they_are(spark, share):
    symbols, ids = corpus.prose("en", 60, 1).replace(" ", " # "), F.col("id")
    text = F.when(ids < 4000 * share, symbols).when(ids >= 3800, "THE SAME LINE AGAIN\n" * 20).otherwise(corpus.prose("en", 60, 2))
    found = quality_rules.quality_verdicts(spark.range(4000).select(ids.alias("doc_id"), text.alias("text")))
    assert [r.doc_id for r in found.filter("kept").select("doc_id").orderBy("doc_id").collect()] == list(range(int(4000 * share), 3800))


def test_a_mild_fault_counts_with_what_else_is_known(spark):
    """The same share of capitals stays in a text that is good otherwise and goes with a second mild fault."""
    capitals = lambda text: " ".join(w.upper() if i % 3 == 0 else w for i, w in enumerate(text.split()))
    symbols = lambda text: " ".join(w + " #" if i % 12 == 0 else w for i, w in enumerate(text.split()))
    rows = [(i, corpus.prose("en", 80, i)) for i in range(300)]
    rows += [(1000 + i, capitals(corpus.prose("en", 80, i))) for i in range(100)] + [(2000 + i, symbols(capitals(corpus.prose("en", 80, i)))) for i in range(10)]
    rows += [(3000 + i, symbols(capitals(corpus.prose("en", 80, i))) + " ###" * 40) for i in range(60)]  # clearly bad
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(corpus.documents(spark, rows)).collect()}
    share = lambda start: sum(k for i, k in kept.items() if start <= i < start + 1000) / sum(start <= i < start + 1000 for i in kept)
    assert share(0) == 1 and share(1000) == 1 and share(2000) == 0 and share(3000) == 0


def test_votes_weigh_as_a_plain_estimate_gives(spark):
    rows = [(i, corpus.prose("en", 60, i) + " #" * (i % 9) + (" WORDS" * 30 if i % 5 == 0 else "")) for i in range(200)]
    measured = corpus.documents(spark, rows).select("doc_id", quality_rules.measures().alias("m"))
    cast = [r.v for r in measured.select(F.array(*quality_rules.votes(F.col("m"))).alias("v")).collect()]
    prior, weights = np.log(9), [(np.log(0.95 / 0.7), np.log(0.05 / 0.3))] * len(quality_rules.RULES)
    for _ in range(12):
        odds = [prior + sum({1: w[0], -1: w[1], -2: -20, 0: 0}[x] for x, w in zip(v, weights)) for v in cast]
        good = 1 / (1 + np.exp(-np.array(odds)))
        share = np.clip(good.mean(), 0.5, 0.95)
        weights = []
        for rule in zip(*cast):
            yes, mild = np.array(rule) == 1, np.array(rule) == -1
            of_good, of_bad = good[yes].sum() + good[mild].sum() + 10, (1 - good)[yes].sum() + (1 - good)[mild].sum() + 10
            weights.append((max(0.3, np.log((good[yes].sum() + 9.5) / of_good / (((1 - good)[yes].sum() + 7) / of_bad))), np.log((good[mild].sum() + 0.5) / of_good / (((1 - good)[mild].sum() + 3) / of_bad))))
        prior = np.log(share / (1 - share))
    model = quality_rules.fit(measured, "m")
    assert model.prior == pytest.approx(prior) and np.allclose(model.weights, weights)


def test_raking_reaches_reachable_targets():
    tokens = np.random.default_rng(0).integers(500, 900, (3, 2)).astype(float)
    targets = [np.array([0.4, 0.3, 0.3]), np.array([0.6, 0.4])]
    kept = mixing.rake(tokens, targets, 0.4)
    assert kept.sum(1) / kept.sum() == pytest.approx(targets[0], abs=1e-3) and kept.sum(0) / kept.sum() == pytest.approx(targets[1], abs=1e-3)
    assert (kept <= tokens).all() and kept.sum() == pytest.approx(0.4 * tokens.sum())


def test_mixture_decides_every_document_once(spark):
    rows = corpus.odd_texts() + [(None, "no id"), (None, None)]
    targets = mixing.Targets(source={"s0": 0.5}, lang={"en": 0.5}, topics=3)
    measured = mixing.with_topics(mixing.described(corpus.documents(spark, rows), targets, ["doc_id", "text"]), targets)
    found = mixing.with_choice(measured, mixing.keep_chances(measured, targets)).collect()
    assert len(found) == len(rows) and all(r.chosen is not None and 0 <= r.chance <= 1 for r in found)
    # Other white space than ASCII's does not end a word here.
    assert all(r._tokens == len(corpus.words_of(r.text)) for r in found)


def test_unnamed_and_missing_languages_keep_a_chance(spark):
    langs = ["en", "de", "fr", "es", "it", None]
    rows = [(i, corpus.prose("en", 50, i), langs[i % 6], f"src{i % 4}") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    measured = mixing.with_topics(mixing.described(docs, MIXTURE, ["doc_id", "lang"]), MIXTURE)
    found = mixing.with_choice(measured, mixing.keep_chances(measured, MIXTURE)).collect()
    assert len(found) == len(rows) and all(r.chance > 0 for r in found)
    assert {r.lang for r in found if r.chosen} == set(langs)


def test_empty_tables_give_empty_results(spark):
    none = corpus.documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert language_id.identify(none, language_id.fit(none, F.lit(True))).count() == 0
    assert quality_knn.score(none, quality_knn.fit(none, labels, F.lit(True))).count() == 0
    assert quality_rules.quality_verdicts(none).count() == 0
    targets = mixing.Targets(source={"s0": 0.5}, lang={"en": 0.5})
    measured = mixing.with_topics(mixing.described(none, targets, ["doc_id"]), targets)
    assert mixing.with_choice(measured, mixing.keep_chances(measured, targets)).count() == 0
