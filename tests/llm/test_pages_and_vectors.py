"""Web archives, URL filtering and embedding groups against brute force, over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cartwise.llm.host_reputation import filter_urls, page_outcomes
from cartwise.llm.lattice_neighbours import near_vectors
from cartwise.llm.web_archive import CHUNK, read_chunks, write_archives


def test_archives_give_back_every_payload(spark):
    big = "é" * (CHUNK + 7)
    rows = [(1, "http://a/\r\nX: y", big), (2, "http://b/", big), (3, None, None), (4, "http://c/", ""), (5, "u", "short"), (6, "u", "short"),
            (8, "u", "z" * 100), (7, "u", "z" * 100), (7, "u", "z" * 100), (None, "u", "w\r\n\r\n" * 50)]
    folder = tempfile.mkdtemp(prefix="run-")
    chunks = read_chunks(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder).collect()
    last = sorted((str(c["page_id"]), c["record_type"], str(c["refers_to"])) for c in chunks if c["last"])
    assert last == sorted([("1", "response", "None"), ("2", "revisit", "1"), ("3", "response", "None"), ("4", "response", "None"),
                           ("5", "response", "None"), ("6", "response", "None"), ("7", "response", "None"), ("7", "revisit", "7"),
                           ("8", "revisit", "7"), ("None", "response", "None")])
    own = sorted((c for c in chunks if c["page_id"] == 1), key=lambda c: c["chunk"])
    assert len(own) > 2 and b"".join(c["data"] for c in own).decode() == big
    assert all(c["digest"] == hashlib.sha256(big.encode()[:c["end"]]).hexdigest() for c in own)


def test_the_longest_rule_decides_and_reputation_fills_in(spark):
    urls = ["http://X.example.NET/en/1?q", "http://example.net/de/", "http://badexample.net", "https://example.com/de/x#y", "http://a.org/fr/", None, "no url"]
    rows = list(enumerate(urls)) + [(100 + i, f"http://bad.example.com/{i}") for i in range(40)] + [(200 + i, f"http://good.example.org/{i}") for i in range(40)]
    outcomes = spark.createDataFrame([(100 + i, True) for i in range(39)] + [(200 + i, False) for i in range(39)] + [(5, None)], "page_id long, bad boolean")
    found = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), outcomes).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None]
    assert (found[0]["host"], found[0]["path"]) == ("x.example.net", "/en/1") and found[5]["host"] == found[6]["path"] == ""
    assert found[139]["verdict"] == "block" and found[239]["verdict"] == "allow" and len(found) == len(rows)


def test_hosts_are_judged_by_the_text_of_their_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    # The advertisement is made up for the test; all other pages stay as they are.
    advert = "<html lang='en'><body><article>" + "<p>Buy cheap chips and win a prize today</p>" * 20 + "</article></body></html>"
    pages = pages.withColumn("html", F.when(F.col("url").contains("//m.casino-win.example.com/"), advert).otherwise(F.col("html")))
    judged = filter_urls(pages, page_outcomes(pages)).where("rule is null").groupBy("host", "verdict").count().collect()
    assert {r["host"] for r in judged if r["verdict"] == "block"} == {"m.casino-win.example.com"}
    assert len({r["host"] for r in judged if r["verdict"] == "allow"}) > 30


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([centres, np.repeat(centres[:4], 30, 0) + 0.15 * rng.normal(size=(120, 32)), centres[:2], centres[:2]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= close.sum(1)).all() and links.sum() >= 0.9 * close.sum()
    assert all(found[i]["component_id"] == i for i in range(60))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_every_vector_joined_to_another_has_a_link(spark):
    rng = np.random.default_rng(8)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 4000, 64)))
    other -= (one * other).sum(1, keepdims=True) * one
    near = 0.902 * one + np.sqrt(1 - 0.902 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, near]))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    joined = {r["component_id"] for r in found if not r["kept"]}
    assert len(joined) > 3600 and all(r["n_links"] == 1 for r in found if r["component_id"] in joined)
