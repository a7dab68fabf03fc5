"""Rule-based document quality: repetition and length rules, then divergence from the language's usual text.

Everything here is DataFrame expressions. A document's histogram of character
classes and of its language's commonest words is compared with that of the whole
language; a document far from either fails. Counts are taken over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.shared import staged, words

SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
MARKS = ".,;:!?'\"()-"
COMMON_WORDS = 20
#: Jensen-Shannon distances (0 to 1) beyond which a document is unlike its language.
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.4
#: The same for the common words' total share. Without any, a text is about 0.34 away where they make up a fifth of all
#: words; by chance, one in some 9000 clean texts of LEAST_WORDS words gets beyond 0.25, longer ones hardly ever.
MOST_SHARE_DISTANCE = 0.25
#: Shorter documents have too few words for a histogram and are judged by the rules alone.
LEAST_WORDS = 50
WINDOW = 5


def _without(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def with_classes(docs: DataFrame, word_chars: Column) -> DataFrame:
    """Add ``n_symbols`` and ``_classes``: counts of symbols, digits, marks, capitals and other of the ``word_chars`` characters."""
    out = docs.withColumns({
        "_rare": F.regexp_replace(F.coalesce("text", F.lit("")), r"[\p{Ll}\s]+", ""), "_plain": word_chars})
    out = out.withColumns({
        "n_symbols": _without(F.col("_rare"), SYMBOLS).cast("long"),
        "_digits": _without(F.col("_rare"), DIGITS),
        "_marks": _without(F.col("_rare"), MARKS),
        "_upper": F.length("_rare") - F.length(F.regexp_replace("_rare", r"\p{Lu}+", "")),
    })
    known = [F.col(c) for c in ("n_symbols", "_digits", "_marks", "_upper")]
    rest = F.col("_plain") - known[0] - known[1] - known[2] - known[3]
    return out.withColumn("_classes", F.array(*[c.cast("double") for c in (*known, rest)])).drop(
        "_rare", "_plain", "_digits", "_marks", "_upper")


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``_words``, ``n_words`` and ``word_chars``."""
    return docs.withColumn("_words", words(F.col("text"))).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long")})


def with_repeats(measured: DataFrame) -> DataFrame:
    """Add ``n_dup_lines``, ``n_repeat_words`` and the words' hashes (``_one``) to rows that carry ``_words``.

    Windows of five words are compared by a 64-bit hash within their document, built
    from pairs of words and pairs of those. Only documents that hold a repeated
    window sort theirs to find its words.
    """
    out = measured.withColumn("_lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                                                 lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    none = F.array().cast("array<bigint>")
    joined = lambda left, right, start, short: F.when(F.size("_words") < WINDOW, none).otherwise(F.zip_with(
        F.slice(left, 1, F.greatest(F.size(left) - short, F.lit(0))), F.slice(right, start, F.size(right)),
        lambda a, b: F.xxhash64(a, b)))
    out = out.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    out = out.withColumn("_two", joined("_one", "_one", 2, 1))
    out = out.withColumn("_four", joined("_two", "_two", 3, 2))
    out = out.withColumn("_windows", joined("_four", "_one", 5, 0))
    out = out.withColumn("_windows", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")), F.col("_windows")).otherwise(none))
    out = out.withColumn("_sorted", F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i")))))
    twice = F.filter("_sorted", lambda e, i: (
        F.coalesce(e["x"] == F.get("_sorted", i - 1)["x"], F.lit(False))
        | F.coalesce(e["x"] == F.get("_sorted", i + 1)["x"], F.lit(False))))
    out = out.withColumn("_at", F.sort_array(F.transform(twice, lambda e: e["i"])))
    covered = F.transform("_at", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - at, F.lit(WINDOW))))
    return out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop(
        "_lines", "_two", "_four", "_windows", "_sorted", "_at")


def language_references(docs: DataFrame) -> DataFrame:
    """Per language with words (null included): class counts, hashes and counts of the commonest words, and all words' count.

    The texts are read once, to count each language's words; characters follow from those counts.
    """
    counts = docs.select(F.coalesce("lang", F.lit("")).alias("_lang"), F.explode(words(F.col("text"))).alias("text")).groupBy(
        "_lang", "text").count()
    totals = with_classes(counts, F.length("text")).groupBy("_lang").agg(
        F.array(*[F.sum(F.col("_classes")[i] * F.col("count")) for i in range(5)]).alias("_ref_classes"),
        F.sum("count").alias("_ref_words"))
    order = Window.partitionBy("_lang").orderBy(F.desc("count"), "text")
    common = (counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= COMMON_WORDS)
              .groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("_rank", F.xxhash64("text").alias("word"), "count"))).alias("_top")))
    return totals.join(common, "_lang").select(
        "_lang", "_ref_classes", "_ref_words", F.col("_top")["word"].alias("_common"), F.col("_top")["count"].alias("_ref_counts"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of counts; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    n, m = total(p), total(q)
    terms = F.zip_with(p, q, lambda a, b: part(a / n, b / m) + part(b / m, a / n))
    return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))).otherwise(0.0)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add the measures, ``base_failed``, the three distances and ``kept`` to every document.

    Takes any table with ``text`` and ``lang``; other columns pass through, except
    that measures replace columns of the same name. ``base_failed``: fewer than 10
    words, or over a fifth of the words in repeated five-word windows. A document of
    at least LEAST_WORDS words is also dropped (``kept`` false) if its character
    classes, its common words or their total share are too far from its language's.
    Null texts count as empty; a null language forms a group of its own; equal rows get
    equal verdicts; an empty table stays empty.
    """
    # The references are a few rows per language; staging lets Spark see their size and choose the join by it.
    references = staged(language_references(docs), "language-references")
    measured = with_repeats(with_classes(with_words(docs), F.col("word_chars"))).withColumn("_lang", F.coalesce("lang", F.lit("")))
    out = measured.join(references, "_lang", "left")
    out = out.withColumn("_counts", F.transform("_common", lambda w: F.size("_one") - F.size(F.array_remove("_one", w))))
    other = lambda counts, n: F.concat(counts.cast("array<double>"), F.array(
        n.cast("double") - F.aggregate(counts.cast("array<double>"), F.lit(0.0), lambda a, b: a + b)))
    in_two = lambda bins, n: F.array(n - F.element_at(bins, -1), F.element_at(bins, -1))
    out = out.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "_word_p": other(F.col("_counts"), F.col("n_words")), "_word_q": other(F.col("_ref_counts"), F.col("_ref_words")),
    })
    out = out.withColumns({
        "class_distance": js_distance(F.col("_classes"), F.col("_ref_classes")),
        "word_distance": js_distance(F.col("_word_p"), F.col("_word_q")),
        "share_distance": js_distance(in_two(F.col("_word_p"), F.col("n_words")), in_two(F.col("_word_q"), F.col("_ref_words"))),
    })
    unlike = (F.col("n_words") >= LEAST_WORDS) & (
        (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE)
        | (F.col("share_distance") > MOST_SHARE_DISTANCE))
    return out.withColumn("kept", ~F.col("base_failed") & ~unlike).drop(
        "_lang", "_words", "_one", "_classes", "_common", "_counts", "_word_p", "_word_q", "_ref_classes", "_ref_words",
        "_ref_counts")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict, without its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance", "share_distance")
