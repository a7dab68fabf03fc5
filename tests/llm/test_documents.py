"""Corpus operators on documents against brute force, over small tables made up for the tests."""

from __future__ import annotations

import gc
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm import near_documents
from cartwise.llm.mixing import mix_sources, mixed_documents
from cartwise.llm.near_documents import near_duplicates
from cartwise.llm.packing import WordTokenizer, pack_documents
from cartwise.llm.quality_rules import judge_documents
from cartwise.llm.repeated_passages import drop_repeated_phrases, drop_repeated_strings
from cartwise.llm.site_lines import drop_site_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = prose(60), prose(150)
    texts = [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [prose(30) + " " + passage + "\n" + prose(20) for _ in range(6)] + [base] * 5
    texts += [base.replace(base.split()[k], "Changed", 1) for k in (3, 40, 90)]
    texts += [None, "", " \n\t ", "one", "One", "x" * 900, "ab " * 300, prose(6000), "é  " * 90]
    return [(i if i != 7 else None, t, [None, "en", "de"][i % 3], [None, "a", "b", "a"][i % 4], 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_measures_match_a_plain_count(docs, rows):
    found = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for doc, text, *_ in rows:
        words = split(text)
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if counts[g] > 1 for j in range(i, i + 5)}
        own = found[doc]
        assert (own["n_words"], own["word_chars"], own["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert own["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_text_unlike_its_language_is_dropped(spark):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in"] * 20 + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(100)]
    rows = [(i, " ".join(rng.choices(common, k=80)), "en") for i in range(60)] + [(99, " ".join("##%%$$" + str(i) for i in range(80)), "en")]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_text_without_common_words_is_dropped(spark):
    rng = random.Random(2)
    common = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(20)]
    rare = lambda: "".join(rng.choices("abcdefgh", k=7))
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.21 else rare() for _ in range(n))
    rows = [(i, prose(50 + i % 40), "en") for i in range(300)] + [(900 + n, " ".join(rare() for _ in range(n)), "en") for n in (60, 2000)]
    found = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not found[960]["kept"] and not found[2900]["kept"]
    assert all(found[i]["kept"] for i in range(300))


def check_components(docs, rows):
    """Compare the near-duplicate components over two-word shingles with those of all pairs."""
    sets = {}
    for doc, text, *_ in rows:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    ids = sorted(i for i in sets if i is not None)
    links = [(a, b) for a in ids for b in ids if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    head, before = {i: i for i in ids}, None
    while head != before:
        before = dict(head)
        for a, b in links:
            head[a] = head[b] = min(head[a], head[b])
    found = {r["doc_id"]: r for r in near_duplicates(docs, width=2).collect()}
    assert {i: (found[i]["n_shingles"], found[i]["component_id"]) for i in ids} == {i: (len(sets[i]), head[i]) for i in ids}
    return head


def test_near_duplicates_match_all_pairs(docs, rows):
    check_components(docs, rows)


@pytest.mark.parametrize("block", [3, 512])
def test_chains_of_near_duplicates_are_found_across_blocks(spark, monkeypatch, block):
    """Three chains whose neighbours are alike but whose ends aren't, next to edits that are too far from all."""
    monkeypatch.setattr(near_documents, "BLOCK", block)
    rng, texts = random.Random(5), []
    for chain in range(3):
        words = [f"w{i}" for i in range(120)]
        for step in range(12):
            words[9 * step:9 * step + 9] = [f"c{chain}s{step}n{i}" for i in range(9)]
            texts.append(" ".join(words))
        texts += [" ".join(f"x{chain}{e}{i}" if i % 9 == e else f"w{i}" for i in range(120)) for e in range(8)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    head = check_components(spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert max(Counter(head.values()).values()) >= 12


def test_phrases_of_earlier_documents_go(docs, rows):
    first, expected = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = split(text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc) != doc:
                gone[i:i + 50] = True
        expected[doc] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r["doc_id"]: tuple(r)[1:] for r in drop_repeated_phrases(docs).collect()} == expected


def test_strings_that_occur_twice_go(docs, rows):
    counts = Counter((r[1] or "").encode()[i:i + 200] for r in rows for i in range(len((r[1] or "").encode()) - 199))
    for row in drop_repeated_strings(docs).collect():
        text = ({r[0]: r[1] for r in rows}[row["doc_id"]] or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(row["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert row["n_removed"] == gone.sum() == sum(s["end"] - s["start"] for s in row["spans"])


def test_boilerplate_stays_on_its_first_page_only(spark):
    rows = [(i, f"unique {i}\n  Accept cookies \nmore {i}", "a") for i in range(20)] + [(50, "Accept cookies", "b"), (51, None, None)]
    found = {r["doc_id"]: r for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0]["n_removed_lines"] == 0 and found[7]["text"] == "unique 7\nmore 7"
    assert found[50]["text"] == "Accept cookies" and found[51]["text"] is None and len(found) == 22


def test_small_sites_lose_their_boilerplate(spark):
    rows = [(i, f"unique {i}\nAll rights reserved", "small") for i in range(9)] + [(100 + i, f"page {i}\nMenu", "large") for i in range(300)]
    rows += [(500, "once\nseen twice", "pair"), (501, "again\nseen twice", "pair")]
    found = {r["doc_id"]: r for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0]["text"] == "unique 0\nAll rights reserved" and all(found[i]["text"] == f"unique {i}" for i in range(1, 9))
    assert found[399]["text"] == "page 299" and found[501]["n_removed_lines"] == 0


def test_mix_meets_its_targets(docs, rows):
    mix = mix_sources(docs).cache()
    total = sum(len(split(r[1])) for r in rows)
    by = {r["source"]: r for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                            F.sum("size").alias("size")).collect()}
    assert abs(sum(r["target"] for r in by.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(r["taken"] - r["target"]) <= 0.5 and r["target"] <= 2 * r["size"] for r in by.values())
    assert mix.where("taken > 2 * size").count() == 0 and mix.count() == len(rows)
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    drawn = mixed_documents(docs)
    assert drawn.columns == docs.columns
    assert sum(len(split(r["text"])) for r in drawn.collect()) == sum(r["taken"] for r in by.values())


def assert_packed(pieces, texts):
    """Every token of every document lies in one piece, and sequences have no gaps; returns how many sequences there are."""
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(VOCABULARY)
    for doc, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        assert all(zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"] and p["doc_tokens"] == len(ids) for p in own)
    sequences = {p["sequence_id"] for p in pieces}
    for number in sequences:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == number), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
    return len(sequences)


def test_packing_holds_every_token_once(docs, rows):
    assert_packed(pack_documents(docs, VOCABULARY, with_ids=True).collect(), {r[0]: r[1] for r in rows})


@pytest.mark.parametrize("words", [1100, 1500, 690])
def test_documents_of_one_length_leave_little_padding(spark, words):
    texts = {i: " ".join(["a"] * (words - 1)) + " b" for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    sequences = assert_packed(pack_documents(docs, VOCABULARY, with_ids=True).collect(), texts)
    assert sequences * 2048 < 1.04 * 200 * (words + 1)


def test_words_keep_their_ids_beside_marks_and_case():
    tokenizer = WordTokenizer(VOCABULARY)
    texts = ["a|b | c", "|", "| |", "", " ", "B\u0130LG\u0130. x", "\u03a3\u0391\u03a3, \u03a3\u0391\u03a3", "don't a\tb\n\nC3PO,"]
    for text, ids in zip(texts, tokenizer(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_marks_surround_them():
    tokenizer = WordTokenizer(VOCABULARY)
    tokenizer(["one, (One) one&&& \"ONE\"", "one-one\tone...\none"])
    assert {part for part in tokenizer.known if "one" in part.lower()} == {"one"}


def test_remembered_words_take_little_memory():
    tokenizer, words = WordTokenizer(VOCABULARY), 100_000
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        for start in range(0, words, 20_000):
            tokenizer([" ".join("".join(chr(97 + int(digit)) for digit in str(i)) + "x" for i in range(start, start + 20_000))])
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(tokenizer.known) == words
    assert held < 60 * words


def test_ids_are_those_of_the_whole_text():
    """Texts made up of characters that lower, compose or split in special ways, and of special tokens, whole and cut off."""
    rng, tokenizer = random.Random(4), WordTokenizer(VOCABULARY)
    pieces = [*"abHIT''.,*|<>-_05  \n\t\x1f\xa0\u00e9\u00df\u0130\u03a3\u0416\u4e2d\u0e01\u0331\u0308\u0307\u0338\u00d7\u2026\u00b2\u212a\u1100\u1161",
              "'s", "'RE", "Don't", "<|endoftext|>", "<|ENDOFTEXT|>", "><|endof", "text|>"]
    texts = ["><|endof", "text|>", ""] + ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)]
    for text, ids in zip(texts, tokenizer(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("operator", [judge_documents, drop_site_lines, near_duplicates, drop_repeated_phrases, drop_repeated_strings, mix_sources])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packing_of_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
