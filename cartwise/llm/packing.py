"""Packing of tokenized documents into fixed-length sequences as a cutting-stock problem.

Documents are cut into full sequences and a remainder, the remainder into one large
piece and at most a few small ones of about a hundred allowed lengths, so that no room
is lost to rounding. The pieces' length histogram is the demand of a linear program whose
columns are patterns (how many pieces of each length share a sequence) and further cuts of
pieces that leave too much room, such as those just over half a sequence long. New patterns
are priced by a knapsack dynamic program until none lowers the number of sequences; the
rounded patterns are then handed to the documents by their rank within their class.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.hashing import LOWER, SPACE, slices, utf8
from cartwise.llm.shared import staged

CAPACITY = 2048
END = 1
#: Parts of words whose token ids a Python worker remembers at once.
REMEMBERED = 400_000
#: What a further cut of a piece may cost, in sequences: it must save about four tokens of padding.
CUT_COST = 0.002
#: Stands between words that are encoded in one text.
MARK = "|"
#: The kind of each byte: white space, an ASCII letter, an apostrophe, other ASCII or a byte of any other character.
BLANK, LETTER, APOSTROPHE, SIGN, FOREIGN = range(5)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[128:], KINDS[SPACE], KINDS[ord("'")] = FOREIGN, BLANK, APOSTROPHE
KINDS[65:91] = KINDS[97:123] = LETTER
#: Whether a part of a word starts between two bytes, by 5 times the kind of the first plus that of the second.
PART_STARTS = np.zeros(25, bool)
PART_STARTS[[5 * a + b for a, b in [(BLANK, LETTER), (BLANK, APOSTROPHE), (BLANK, SIGN), (BLANK, FOREIGN),
                                    (LETTER, APOSTROPHE), (LETTER, SIGN), (SIGN, LETTER)]]] = True


def piece_lengths(capacity: int, fine: int = 16) -> np.ndarray:
    """The lengths a piece may have: every length up to ``fine``, then steps of about 1/fine."""
    bounds = [1]
    while bounds[-1] < capacity:
        bounds.append(min(capacity, bounds[-1] + max(1, bounds[-1] // fine)))
    return np.array(bounds)


def further_cuts(sizes: np.ndarray, capacity: int) -> dict[int, list[int]]:
    """The classes that a piece of a class may be cut into once more, so that it fits beside whole ones of its length.

    Whole pieces of one length leave the same room in each sequence; the parts have that
    length, then whatever is left. Rooms under a sixteenth of the sequence aren't worth a cut.
    """
    cuts = {}
    for k, size in enumerate(sizes.tolist()):
        room, left, parts = capacity % size, size, []
        while left and room >= capacity // 16:
            parts.append(int(np.searchsorted(sizes, min(left, room), "right")) - 1)
            left -= int(sizes[parts[-1]])
        if parts:
            cuts[k] = parts
    return cuts


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct part of a word once.

    Only for byte-level tokenizers that fold case, mark the last token of a word, have one id for
    MARK and never join characters across white space, or ASCII letters and other ASCII characters
    (but for an apostrophe and the letters behind it), so that a text's ids are those of its parts.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # Arrow columns take far less memory than a dictionary, and give it back whole when they are replaced.
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")

    @property
    def known(self) -> list[str]:
        """The parts of words whose ids are remembered."""
        return self.words.to_pylist()

    def _groups(self, words: list[str], between: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """The words a thousand to a text, which takes half the time of single ones, and each text's ids."""
        for group in (words[i:i + 1000] for i in range(0, len(words), 1000)):
            # One text at a time, as the tokenizer's results take many times the memory of their ids.
            found, = self.tokenizer.encode_batch_fast([between.join(group)], add_special_tokens=False)
            yield group, np.array(found.ids, "<u4")

    def _encode(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        # Letters such as the dotted capital I lower into one with an accent behind it, which is a word of its own.
        letters = [word for word in words if word.lower().isalpha()]
        others = list(set(words).difference(letters))
        for group, ids in self._groups(letters, " "):
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                yield from ((word, data[low:high]) for word, low, high in zip(group, [0, *ends], ends))
            else:  # the tokenizer knows fewer letters than Python
                others += group
        for group, ids in self._groups([word for word in others if MARK not in word], f" {MARK} "):
            marks, data = (4 * np.flatnonzero(ids == self.mark)).tolist(), ids.tobytes()
            for word, low, high in zip(group, [0, *(mark + 4 for mark in marks)], [*marks, len(data)], strict=True):
                yield word, data[low:high]
        for word in others:
            if MARK in word:
                yield word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _parts(self, data: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts in order, in lower case, and for each row bound the number of parts before it."""
        kinds, text = KINDS[data], LOWER[data]
        # A letter that an accent follows keeps its case, as some have an accented form in lower case only.
        accented = np.flatnonzero(data[1:] >= 0xCC)
        text[accented] = data[accented]
        starts = np.ones(len(data), bool)
        starts[1:] = PART_STARTS[5 * kinds[:-1] + kinds[1:]]
        for token in self.special.finditer(data):
            low, high = token.span()
            if np.searchsorted(rows, low, "right") < np.searchsorted(rows, high, "left"):
                continue  # begins in one text and ends in another
            starts[low + 1:high], starts[low], starts[high:high + 1] = False, True, True
            text[low:high] = data[low:high]
        starts[rows[rows < len(data)]] = True
        inside = kinds != BLANK
        starts &= inside
        bounds = np.append(np.flatnonzero(starts[inside]), np.count_nonzero(inside))
        parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text[inside])])
        return parts, np.searchsorted(np.flatnonzero(starts), rows)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers; new parts of all texts are encoded in one go."""
        parts, rows = self._parts(*utf8(pa.array(texts, pa.large_string())))
        parts = parts.dictionary_encode()
        places = pc.index_in(parts.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = parts.dictionary.filter(pa.array(places < 0))
        places[places < 0] = len(self.words) + np.arange(len(new))
        words = new.to_pylist()
        encoded = dict(self._encode(words))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, pa.array([encoded[word] for word in words], pa.large_binary())])
        found = self.ids.take(pa.array(places))
        if len(self.words) > REMEMBERED:
            self.words, self.ids = parts.dictionary, found
        ids = found.take(parts.indices)
        data, bounds = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)[rows].tolist() if len(ids) else [0] * len(rows)
        return [data[low:high].to_pybytes() if low < high else b"" for low, high in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; its later tasks find the words of the earlier ones."""
    return WordTokenizer(path)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Cut every document's ids into pieces of the lengths that patterns are made of.

    ``part`` and ``turn`` number the pieces of a class within a task, which gives each
    a rank without sorting: the rows must be staged before the ranks are used.
    ``parts_crc32`` are the checksums of the parts of its further cut.
    """
    classes = piece_lengths(capacity)
    bounds = {k: np.cumsum([0, *classes[parts]]).tolist() for k, parts in further_cuts(classes, capacity).items()}
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int, part int, turn long, parts_crc32 array<long>" + (
        ", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, turns, part = word_tokenizer(tokenizer), np.zeros(len(classes), np.int64), TaskContext.get().partitionId()
        end = np.array([END], "<u4").tobytes()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            names = [f.split()[0] for f in fields.split(", ")]
            kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
            return pa.RecordBatch.from_arrays([pa.array(c, kinds[f.split()[1]]) for c, f in zip(zip(*rows), fields.split(", "))], names)

        for batch in (some for whole in batches for some in slices(whole, "text")):
            rows, held = [], 0
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode([text or "" for text in batch["text"].to_pylist()])):
                ids += end
                n = len(ids) // 4
                start = 0
                while start < n:  # the longest piece that the rest of the document fills
                    k = int(np.searchsorted(classes, n - start, "right")) - 1
                    piece = ids[4 * start:4 * (start + int(classes[k]))]
                    at = bounds.get(k, ())
                    parts = [zlib.crc32(piece[4 * low:4 * high]) for low, high in zip(at, at[1:])]
                    rows.append((doc, start, int(classes[k]), zlib.crc32(piece), n, k, part, int(turns[k]), parts) + ((piece,) if with_ids else ()))
                    turns[k] += 1
                    start += int(classes[k])
                held += len(ids)
                if held > 1 << 24:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)
            del rows
            pa.default_memory_pool().release_unused()  # else the worker keeps it, also while it waits for its next task

    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def knapsack(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, Callable[[int], np.ndarray]]:
    """The most value that fits into the capacity, any number of each size, and a function from room to its best pattern."""
    best, steps = np.zeros(capacity + 1), []
    for k, (size, value) in enumerate(zip(sizes.tolist(), values.tolist())):
        n = 1
        while n * size <= capacity:  # 1, 2, 4, ... of a size together make any number of it
            gain = best[:capacity + 1 - n * size] + n * value
            better = np.zeros(capacity + 1, bool)
            better[n * size:] = gain > best[n * size:] + 1e-12
            best[n * size:] = np.where(better[n * size:], gain, best[n * size:])
            steps.append((k, n, better))
            n *= 2

    def pattern(room: int) -> np.ndarray:
        out = np.zeros(len(sizes))
        for k, n, better in reversed(steps):
            if better[room]:
                out[k] += n
                room -= n * int(sizes[k])
        return out

    return float(best[capacity]), pattern


def relaxed_patterns(need: np.ndarray, sizes: np.ndarray, capacity: int, cuts: np.ndarray, gap: float,
                     rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve the linear program by column generation: the basis' columns, their costs and how often each is used.

    A column is a pattern, which costs a sequence, or one of ``cuts``, at CUT_COST: it
    takes a piece of one class (1) and gives its parts (-1 each). A round prices new
    patterns at a mean of the current prices and those that gave the best lower bound,
    which steadies them. It ends within ``gap`` of the bound, or after ``rounds`` rounds
    with a solution that is feasible all the same.
    """
    m, rng = len(need), np.random.default_rng(0)
    basis, costs = np.diag((capacity // sizes).astype(float)), np.ones(m)
    inverse = np.diag(1 / np.diag(basis))
    amounts, pool, pool_costs = inverse @ need, np.zeros((0, m)), np.zeros(0)
    steady = sizes / capacity
    bound, weight = float(need @ steady), 0.5
    for _ in range(rounds):
        while len(pool):
            gain = pool @ (costs @ inverse) - pool_costs
            best = int(gain.argmax())
            if gain[best] <= 1e-7:
                break
            step = inverse @ pool[best]
            ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
            leaves = int(ratio.argmin())
            entering = ratio[leaves]
            amounts = np.maximum(amounts - entering * step, 0)
            amounts[leaves] = entering
            basis[:, leaves], costs[leaves] = pool[best], pool_costs[best]
            inverse[leaves] /= step[leaves]
            others = np.arange(m) != leaves
            inverse[others] -= np.outer(step[others], inverse[leaves])
        prices = costs @ inverse
        mean = weight * steady + (1 - weight) * prices
        for cut in cuts:  # shorter pieces first: for a valid bound, none may be worth more than its parts and the cut
            mean[cut > 0] = min(mean[cut > 0][0], CUT_COST - (cut * (cut < 0)) @ mean)
        value, pattern_for = knapsack(mean, sizes, capacity)
        mean /= max(value, 1)  # scaling down keeps it valid for the cuts as well
        if need @ mean > bound:
            bound, steady = float(need @ mean), mean
        if bound >= (costs @ amounts) * (1 - gap):
            break
        new = [pattern_for(capacity)]
        for k in rng.choice(m, min(m, 48), replace=False):
            new.append(pattern_for(capacity - int(sizes[k])))
            new[-1][k] += 1
        if not len(pool):
            pool, pool_costs = cuts, np.full(len(cuts), CUT_COST)
        pool, pool_costs = np.vstack([pool, new]), np.append(pool_costs, np.ones(len(new)))
        if (np.array(new) @ prices).max() > 1 + 1e-7:
            weight = 0.5
        elif weight:
            weight = weight / 2 if weight > 0.05 else 0.0
        else:
            break
    return basis, costs, amounts


def cutting_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = 3e-3,
                     rounds: int = 150) -> tuple[dict[int, int], list[tuple[np.ndarray, int]]]:
    """How many pieces of a class to cut further, and patterns (pieces of each class) with how many sequences use each.

    Together the patterns hold the demand exactly, as it is after the cuts. The linear
    program's amounts are rounded down; further sequences take what is left, longest
    pieces first.
    """
    cuts = {k: parts for k, parts in further_cuts(sizes, capacity).items() if demand[k]}
    used = np.union1d(np.flatnonzero(demand), [part for parts in cuts.values() for part in parts]).astype(int)
    size, left, further, out = sizes[used], demand[used].copy(), {}, []

    def use(pattern: np.ndarray, most: float) -> None:
        held = pattern > 0
        times = min(most, int((left[held] // pattern[held]).min())) if held.any() else 0
        if times > 0:
            whole = np.zeros(len(demand), np.int64)
            whole[used] = pattern
            out.append((whole, int(times)))
            left[:] -= int(times) * pattern

    if len(used):
        columns = np.zeros((len(cuts), len(used)))
        for column, (k, parts) in zip(columns, cuts.items()):
            np.subtract.at(column, np.searchsorted(used, parts), 1)
            column[np.searchsorted(used, k)] = 1
        # A trace of every class keeps equal steps from going in circles.
        need = left + np.random.default_rng(1).uniform(1e-4, 1e-3, len(used))
        basis, costs, amounts = relaxed_patterns(need, size, capacity, columns, gap, rounds)
        for k in np.flatnonzero(costs < 1):
            kind = int(used[basis[:, k] > 0][0])
            further[kind] = min(int(amounts[k]), int(demand[kind]))  # parts aren't cut again
            left -= further[kind] * basis[:, k].round().astype(np.int64)
        for k in np.argsort(-amounts):
            if costs[k] == 1:
                use(basis[:, k].round().astype(np.int64), int(amounts[k] + 1e-6))
    while left.any():
        pattern, room = np.zeros(len(used), np.int64), capacity
        for k in range(len(used) - 1, -1, -1):
            pattern[k] = min(left[k], room // size[k])
            room -= pattern[k] * size[k]
        use(pattern, np.inf)
    return {k: n for k, n in further.items() if n}, out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (ids before it in its
    sequence) and, on demand, ``ids`` (little-endian 32-bit). A document's ids end with
    END; a null or empty text has only that. Repeated rows are packed one by one; rows
    without a doc_id keep null there; an empty table gives an empty one. Only a
    histogram of piece lengths, of fixed size, reaches the driver.
    """
    pieces = staged(document_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    classes = piece_lengths(capacity)
    counts = pieces.groupBy("part", "class").agg(F.count("*").alias("n"))
    demand = np.zeros(len(classes), np.int64)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        demand[row["class"]] = row["n"]

    # Ranks of a class run through its patterns: from each bound on, a sequence takes so many pieces, the first of them
    # behind the longer pieces of its pattern. So every piece finds its place alone, and no token ids are shuffled.
    further, patterns = cutting_patterns(demand, classes, capacity)
    plan: dict[int, list[tuple[int, int, int, int]]] = {k: [] for k in range(len(classes))}
    given, sequences = np.zeros(len(classes), np.int64), 0
    for pattern, times in patterns:
        offset = 0
        for k in np.flatnonzero(pattern)[::-1]:
            plan[k].append((int(given[k]), int(pattern[k]), sequences, offset))
            given[k] += int(pattern[k]) * times
            offset += int(pattern[k] * classes[k])
        sequences += times
    tables = {k: np.array(v, np.int64).T for k, v in plan.items() if v}

    @F.pandas_udf("sequence_id long, offset long")
    def place(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out, kinds, ranks = np.zeros((2, len(kind)), np.int64), kind.to_numpy(), rank.to_numpy()
        for k in np.unique(kinds):
            here = kinds == k
            first, each, base, offset = tables[k]
            at = np.searchsorted(first, ranks[here], "right") - 1
            turn = ranks[here] - first[at]
            out[:, here] = base[at] + turn // each[at], offset[at] + turn % each[at] * classes[k]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    # Staged, so that Spark sees how small this is and needn't shuffle the pieces to join it.
    offsets = staged(counts.select(F.col("part").alias("_part"), F.col("class").alias("_class"), (F.sum("n").over(before) - F.col("n")).alias("_first")),
                     "first-ranks")
    ranked = pieces.join(offsets, (F.col("part") == F.col("_part")) & (F.col("class") == F.col("_class"))).withColumn(
        "rank", F.col("_first") + F.col("turn"))
    placed = (_cut_further(ranked, further, demand, classes, capacity) if further else ranked).withColumn("place", place("class", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", *(["ids"] if with_ids else []))


def _cut_further(ranked: DataFrame, further: dict[int, int], demand: np.ndarray, classes: np.ndarray, capacity: int) -> DataFrame:
    """Cut the first so many pieces of some classes into their parts, whose ranks follow those of their class's whole pieces."""
    cut, taken, rows = further_cuts(classes, capacity), demand.copy(), []
    for k, n in further.items():
        taken[k] -= n
    for k, n in further.items():
        parts, shift = [], 0
        for at, part in enumerate(cut[k]):
            parts.append({"at": at, "shift": shift, "length": int(classes[part]), "class": part, "first": int(taken[part])})
            taken[part] += n
            shift += int(classes[part])
        rows.append({"kind": k, "cut": n, "parts": parts})
    # A row for each of about a hundred classes at most; as an Arrow table, since Spark starts further Python workers for a list.
    plan = F.broadcast(ranked.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), "kind int, cut long, parts array<struct<at:int,shift:long,length:long,class:int,first:long>>"))
    piece = lambda shift, length, kind, rank, crc: F.struct(
        shift.alias("shift"), length.alias("length"), kind.alias("class"), rank.alias("rank"), crc.alias("ids_crc32"))
    whole = F.array(piece(F.lit(0).cast("long"), F.col("length"), F.col("class"), F.col("rank") - F.coalesce("cut", F.lit(0)), F.col("ids_crc32")))
    parts = F.transform("parts", lambda p: piece(p["shift"], p["length"], p["class"], p["first"] + F.col("rank"), F.get("parts_crc32", p["at"])))
    found = ranked.join(plan, F.col("class") == F.col("kind"), "left").withColumn("piece", F.explode(F.when(F.col("rank") < F.col("cut"), parts).otherwise(whole)))
    ids = [F.substring("ids", (4 * F.col("piece.shift") + 1).cast("int"), (4 * F.col("piece.length")).cast("int")).alias("ids")] if "ids" in ranked.columns else []
    return found.select("doc_id", (F.col("start") + F.col("piece.shift")).alias("start"), "doc_tokens", *ids,
                        "piece.length", "piece.class", "piece.rank", "piece.ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
