"""Language, quality, line templates, mixing and chats on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import COLUMNS, DOCUMENTS
from trackflow.llm import chat, language, line_templates, mixing, quality


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    given = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.filter("held_out").join(given, "doc_id").collect()
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.97


def test_language_of_odd_rows(documents, no_documents):
    model = language.train(documents, F.lit(True))
    rows = language.identify(documents, model).collect()
    assert len(rows) == len(DOCUMENTS) and rows[0]["row"] == 1
    found = [(row["doc_id"], row["lang_pred"]) for row in rows]
    assert {i for i, name in found if name == "und"} == {5, 6, 7, 8}
    assert (4, "de") in found and (1, "en") in found
    nothing = language.train(no_documents, F.lit(True))
    assert {row["lang_pred"] for row in language.identify(documents, nothing).collect()} == {"und"}
    assert language.identify(no_documents, model).collect() == []


def test_documents_without_given_language_stay(documents):
    with_letters = sorted((row[0] or 0 for row in DOCUMENTS if row[0] not in (5, 6, 7, 8)))
    raw = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(documents.sparkSession, raw, "").collect()
    assert sorted(row["doc_id"] or 0 for row in kept) == with_letters
    partly = documents.withColumn("lang", F.when(F.expr("doc_id not in (2, 12)"), F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(documents.sparkSession, partly, "").collect()
    assert sorted(row["doc_id"] or 0 for row in kept) == with_letters
    predicted = language.identify(partly, language.train(partly, F.lit(True))).collect()
    assert {(row["doc_id"], row["lang"]) for row in kept if row["doc_id"] in (2, 12)} == {
        (row["doc_id"], row["lang_pred"]) for row in predicted if row["doc_id"] in (2, 12)}


def test_quality_of_held_out_documents(spark, sf001):
    found = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.9


def test_threshold_comes_from_all_labels(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = quality.train(documents, labels, max_labels=60)
    rows = documents.join(labels.filter("quality is not null"), "doc_id").select("text", "quality").collect()
    scores = model.raw(np.array([quality.text_features(row["text"]) for row in rows]))
    bad = np.mean([row["quality"] != 1 for row in rows])
    assert len(rows) > 60 and model.threshold == pytest.approx(np.quantile(scores, bad))


def test_quality_of_odd_rows(spark, documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (4, 1), (9, 0), (5, 0), (99, 1), (2, None), (None, 0)],
                                   "doc_id bigint, quality int")
    model = quality.train(documents, labels)
    rows = quality.score(documents, model).collect()
    assert len(rows) == len(DOCUMENTS) and all(0 <= row["quality_score"] <= 1 for row in rows)
    scores = {row["doc_id"]: row["quality_score"] for row in rows}
    assert scores[1] > 0.3 > scores[9]
    unlabelled = quality.train(documents, labels.limit(0))
    assert len({row["quality_score"] for row in quality.score(documents, unlabelled).collect()}) == 1
    assert quality.score(no_documents, model).collect() == []


def test_recurring_lines_stay_in_their_first_document(spark, no_documents):
    shared = "This page was printed on 12 May by the night shift."
    varied = "Posted on the board by {} one rainy evening in town."
    rows = [(1, f"{shared}\nOnly here stands this line about quiet rivers.", "en", "a"),
            (2, f"A line of its own about mountains and snow.\n{shared.replace('12', '30')}\nshort one", "en", "a"),
            (3, f"{varied.format('Alice')}\nshort one\nPosted on the whole quite another line that is long here.", "en", "a"),
            (4, f"{varied.format('Robert')}\nTwice in one text is fine here.\nTwice in one text is fine here.", None, None),
            (5, None, "en", "a"), (None, shared, "en", "a"), (6, "", "en", "a")]
    table = spark.createDataFrame(rows, COLUMNS).withColumn("template", F.lit(7))
    found = {row["doc_id"]: row for row in line_templates.drop_recurring_lines(table).collect()}
    texts = {row[0]: row[1] for row in rows}
    assert {i: row["lines_dropped"] for i, row in found.items()} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0, None: 0, 6: 0}
    assert all(found[i]["text"] == texts[i] for i in (1, 5, 6, None))
    assert found[3]["text"] == texts[3].replace("\nshort one", "")
    assert found[2]["text"] == "A line of its own about mountains and snow.\nshort one"
    assert found[4]["text"].count("Twice") == 2 and "Robert" not in found[4]["text"]
    assert line_templates.drop_recurring_lines(no_documents).collect() == []


def test_one_leaf_holds_several_templates(spark):
    # made-up lines with the same number of words and the same first words
    families = ["All of the photos by {} were taken in the old harbour",
                "All of the recipes from {} need butter and some fresh milk"]
    rows = [(i, families[i % 2].format(name), "en", "a") for i, name in
            enumerate(["Alice", "Robert", "Carol", "David", "Erin", "Frank"])]
    rows += [(i, "All of the " + " ".join(f"{c}{'xyz'[i % 3]}{'pqrs'[i % 4]}" for c in "abcdefghi"), "en", "a")
             for i in range(6, 16)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {row["doc_id"] for row in found if row["lines_dropped"]} == {2, 3, 4, 5}


def test_short_lines_recur_only_as_a_whole(spark):
    rows = [(1, "All rights reserved.\n\n12 34\nPage 1\nBy Alice Moore", "en", "a"),
            (2, "Own words\n\n56 78\nPage 2\nBy Carol Moore\nAll rights reserved.", "en", "a")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {row["doc_id"]: row["text"] for row in found} == {
        1: rows[0][1], 2: "Own words\n\n56 78\nBy Carol Moore"}


def test_different_words_have_different_marks():
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    assert len(set(line_templates.word_marks(words))) == len(words)


def test_source_targets_share_what_is_above_the_limit(spark):
    sizes = [("a", 10), ("b", 300), ("c", 5), ("d", 200), (None, 85), ("e", 0)]
    found = {row["source"]: row["target"] for row in
             mixing.source_targets(spark.createDataFrame(sizes, "source string, size bigint")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [1, 2, 3, 1, 2, 3]))
    capped, given = set(), dict(sizes)
    while True:  # share by weight, fix what is above its limit, and share again
        rest = sum(given.values()) - sum(3 * given[s] for s in capped)
        level = rest / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and w * level > 3 * given[s]}
        if not above:
            break
        capped |= above
    assert found == pytest.approx({s: 3 * given[s] if s in capped else w * level for s, w in weights.items()})


def test_flight_keeps_both_sums():
    draw = random.Random(1)
    sizes, chances = [draw.randint(1, 500) for _ in range(400)], [0.3] * 400
    flown = mixing.fly(sizes, chances, draw)
    assert sum(0 < c < 1 for c in flown) <= 2
    assert sum(flown) == pytest.approx(120)
    assert np.dot(flown, sizes) == pytest.approx(0.3 * sum(sizes))


def test_mix_meets_targets_beside_very_long_documents(spark):
    draw = random.Random(8)
    rows = [(1000 * k + i, "word " * (20_000 if i < 2 else draw.randint(1, 400)), name)
            for k, name in enumerate("abcd") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for blocks in (10_000, 60):
        taken = {}
        for row in mixing.mix(table, rows_per_block=blocks).collect():
            assert 0 <= row["repeats"] <= 3
            words, target = taken.get(row["source"], (0, row["target"]))
            taken[row["source"]] = words + row["size"] * row["repeats"], target
        assert all(abs(words - target) <= 0.002 * target for words, target in taken.values()), taken


def test_mix_meets_targets_and_repeats_itself(spark, documents, no_documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 200), "en", draw.choice("abcd")) for i in range(800)]
    table = spark.createDataFrame(rows, COLUMNS)
    first = sorted(tuple(row) for row in mixing.mix(table, rows_per_block=100).collect())
    assert first == sorted(tuple(row) for row in mixing.mix(table.repartition(7), rows_per_block=100).collect())
    taken, target = {}, {}
    for _, _, source, size, _, wanted, repeats in first:
        taken[source] = taken.get(source, 0) + size * repeats
        target[source] = wanted
        assert 0 <= repeats <= 3
    assert taken == pytest.approx(target, rel=0.002)
    assert len(mixing.mix(documents).collect()) == len(DOCUMENTS)
    assert mixing.mixed_rows(documents).columns == documents.columns
    assert mixing.mix(no_documents).collect() == []


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye"), ("assistant", None)]
    rows = [(conv, turn, *said) for conv, many in ((1, 2), (2, 4), (3, 4), (4, 1)) for turn, said in
            enumerate(talk[:many])]
    rows += [(5, 0, "user", "Hi"), (5, 1, "assistant", "Hello!"), (5, 1, "assistant", "Hello!"),
             (None, 0, None, "Alone"), (6, None, "user", "")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {row["conv_id"]: (row["n_turns"], row["text"]) for row in chat.render_chats(table).collect()}
    assert set(found) == {2, 5, None, 6}
    assert found[5] == (2, "<|user|>\nHi\n<|end|>\n<|assistant|>\nHello!\n<|end|>\n")
    assert found[2][1].endswith("<|user|>\nBye\n<|end|>\n<|assistant|>\n\n<|end|>\n")
    assert found[None] == (1, "<|unknown|>\nAlone\n<|end|>\n")
    assert chat.render_chats(table.limit(0)).collect() == []
