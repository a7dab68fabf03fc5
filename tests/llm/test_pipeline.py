"""The corpus pipeline's stages: what they keep, and tables whose extra columns are named like an operator's own."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwise.llm.packing import pack_documents

CLASHES = ["_kept", "_lang", "_common", "kept", "_site", "_boilerplate", "n_lines", "target", "source_size", "_source", "size", "taken",
           "copies", "_copy", "others", "doc", "copy", "n_words"]


def test_stages_pass_on_columns_of_any_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    named = plain.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in CLASHES])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        want, found = stage(spark, plain, folder), stage(spark, named, folder)
        assert found.columns == named.columns, name
        assert found.where(" or ".join(f"`{c}` <> concat('{c} ', doc_id)" for c in CLASHES)).count() == 0
        rows = lambda df: sorted(map(str, df.select(*plain.columns).collect()))
        assert rows(found) == rows(want) != [], name


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.quality(spark, docs, folder)
    assert 0.7 * docs.count() < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.join(kept, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.where("length * 4 <> length(ids)").count() == 0


@pytest.mark.parametrize("text", ["BİLGİ. İ, İ. Iı. ŞİŞLİ,", "ΟΔΟΣ. ΣΑΣ, Σ. ὈΔΥΣΣΕΎΣ.", "ÇA. Ǆ. ß. ẞ, ŉ. ﬁ, ΐ.", "É. ȧ, x."])
def test_ids_are_the_tokenizers_own(spark, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path, with_ids=True).orderBy("start").collect()
    ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]
