"""The rule ensemble: statistics against plain counts, accuracy on held-out labels, and odd tables made up for the tests."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from cartwise.llm.rule_ensemble import STATISTICS, classify_documents, quality_scores, text_statistics, tree_rules

TEXTS = [None, "", " \n\t", "One", "a | b | c\nÉTÉ 42!! a a", "x" * 5000 + " ##", "Two words.\n\nAnd: more, words; é ß 7 €$%"]


def test_statistics_match_plain_counts(spark):
    found = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").select(
        "doc_id", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]).collect()
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = lambda test: sum(map(test, text)) / (len(text) or 1)
        kind = lambda c: unicodedata.category(c)
        n = len(words) or 1
        want = [len(words), len(text) / n if words else 0, len(set(words)) / n, len(words) / (text.count("\n") + 1),
                count(lambda c: kind(c) == "Lu"), count(lambda c: c in "0123456789"), count(lambda c: c in ".,;:!?"),
                count(lambda c: kind(c)[0] not in "LMN" and not c.isspace() and c not in ".,;:!?'\"()-"),
                sum(len(w) == 1 for w in words) / n]
        assert [row[s] for s in STATISTICS] == pytest.approx(want)


def test_paths_become_rules():
    tree = """Tree 0 (weight 1.0):
    If (feature 0 <= 5.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 5.5)
     If (feature 0 <= 9.0)
      Predict: 1.0"""
    inf = float("inf")
    assert {r.limits for r in tree_rules(tree, ("a", "b"))} == {
        (("a", -inf, 5.5),), (("a", -inf, 5.5), ("b", -inf, 2.0)), (("a", -inf, 5.5), ("b", 2.0, inf)), (("a", 5.5, inf),), (("a", 5.5, 9.0),)}


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n, right, missed = held.selectExpr("count(*)", "count_if(predicted = quality)", "count_if(quality = 0 and predicted = 1)").first()
    assert n > 700 and right >= 0.98 * n and missed <= 5
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_odd_tables(spark):
    docs = spark.createDataFrame([(i, t, "a", 1.0) for i, t in enumerate(TEXTS)] + [(None, "x", None, None)] * 2,
                                 "doc_id long, text string, score string, words double")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, held_out string")
    for marks in ([], [(1, None, "")], [(i, 1, "") for i in range(7)], [(i, i % 2, "") for i in range(7)] * 2 + [(99, 0, "")]):
        found = classify_documents(docs, labels(marks)).collect()
        assert len(found) == len(TEXTS) + 2 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
        assert found[0]["score"] == found[1]["score"] or len({r["score"] for r in found if r["doc_id"] in (0, 1)}) == 1
    assert classify_documents(docs.limit(0), labels([])).count() == 0
