"""Removal of long passages that repeat: word passages seen in earlier documents, and byte strings seen twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.hashing import slices, utf8, word_bounds
from cartwise.llm.repeats import covered, keyed, repeated_ranges

PHRASE_WORDS = 50
STRING_BYTES = 200


def drop_repeated_phrases(docs: DataFrame, window: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word inside a run of ``window`` words that a document with a smaller doc_id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined
    by blanks). All runs are judged on the input. Null and short texts lose nothing;
    rows that share a doc_id don't count as earlier than each other; rows without one
    come last; an empty table gives an empty one.
    """
    known = keyed(docs)
    ranges = repeated_ranges(known, "word", window, 8, (0, 1), lambda n, least: least < F.col("doc"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                data, rows = utf8(some["text"])
                starts, ends, counts = word_bounds(data, rows)
                raw, out = data.tobytes(), ([], [], [])
                for first, last, spans in zip(counts[:-1].tolist(), counts[1:].tolist(), some["ranges"].to_pylist()):
                    keep = np.ones(last - first, bool)
                    for low, high in covered(spans, window):
                        keep[low:high] = False
                    own = first + np.flatnonzero(keep)
                    out[0].append(last - first)
                    out[1].append(last - first - len(own))
                    out[2].append(b" ".join([raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]).decode())
                yield pa.RecordBatch.from_arrays([some["doc_id"].cast(pa.int64()), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                                  pa.array(out[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return known.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def drop_repeated_strings(docs: DataFrame, window: int = STRING_BYTES) -> DataFrame:
    """Remove every byte inside a string of ``window`` bytes that also starts anywhere else, in the same document or another.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed runs as
    start and end byte) and ``kept`` (the bytes left, as binary: a cut may split a
    character). All strings are judged on the input, so every copy goes. Null and short
    texts lose nothing; a repeated row is a copy; an empty table gives an empty one.
    """
    known = keyed(docs)
    ranges = repeated_ranges(known, "byte", window, 32, (0, 13, 1), lambda n, least: n > 1)
    fields = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                data, rows = utf8(some["text"])
                raw, out = data.tobytes(), ([], [], [], [])
                for first, last, found in zip(rows[:-1].tolist(), rows[1:].tolist(), some["ranges"].to_pylist()):
                    runs, at, kept = covered(found, window), first, []
                    for low, high in runs:
                        kept.append(raw[at:first + low])
                        at = first + high
                    kept.append(raw[at:last])
                    out[0].append(last - first)
                    out[1].append(sum(high - low for low, high in runs))
                    out[2].append([{"start": low, "end": high} for low, high in runs])
                    out[3].append(b"".join(kept))
                yield pa.RecordBatch.from_arrays([some["doc_id"].cast(pa.int64()), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                                  pa.array(out[2], span), pa.array(out[3], pa.binary())],
                                                 names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return known.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(cut, fields)


def phrase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once phrases of earlier documents are gone."""
    kept = drop_repeated_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def string_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings that occur twice are gone."""
    kept = drop_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
