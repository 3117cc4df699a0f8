"""Rule-based document quality: repetition and length rules, then distance to ordinary prose.

A document that passes the plain rules is compared with a language reference. Two histograms are
taken from the whole text: the share of each character class among its word characters, and the
share of each common word among its words. Their Jensen-Shannon distance to the reference of the
document's language says how unlike prose the text is: tables, symbol noise and shouted text lie
far away. Short texts have unsteady histograms, so each comparison has a minimum length.

Everything is a DataFrame expression over one row, so no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.batches import computed_once

#: Share of each character class among the non-space characters of ordinary prose. Digits count
#: as plain, so that a number or a key in a short text does not make it unlike prose.
PROSE_CLASSES = {"plain": 0.935, "capital": 0.030, "punctuation": 0.034, "symbol": 0.001}

#: Share of the most common words of a language among all its words.
COMMON_WORDS = {
    "en": {"the": 0.060, "of": 0.030, "and": 0.027, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.011},
    "fr": {"de": 0.055, "la": 0.030, "le": 0.024, "et": 0.022, "les": 0.019, "des": 0.018, "en": 0.013, "que": 0.011},
    "de": {"der": 0.034, "die": 0.033, "und": 0.028, "in": 0.018, "den": 0.012, "von": 0.010, "zu": 0.010, "das": 0.010},
    "es": {"de": 0.060, "la": 0.037, "que": 0.029, "el": 0.028, "en": 0.025, "y": 0.024, "los": 0.016, "se": 0.013},
}

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _windows(words: Column, bits: Column) -> Column:
    """Sorted three-word windows of an array: hash bits above, the start position in the low bits.

    Equal windows become neighbours. A text of 1,000 words keeps 54 hash bits, one of a million 44.
    """
    size = F.size(words)
    triples = F.slice(F.arrays_zip(words, F.slice(words, 2, size), F.slice(words, 3, size)), 1, F.greatest(size - 2, F.lit(0)))
    return F.sort_array(
        F.transform(triples, lambda x, i: F.call_function("shiftleft", F.xxhash64(x), bits).bitwiseOR(i.cast("long")))
    )


def _covered(windows: Column, bits: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice."""
    neighbours = F.arrays_zip(windows.alias("a"), F.slice(windows, 2, F.size(windows)).alias("b"))
    shift = lambda x: F.call_function("shiftright", x, bits)
    repeated = F.filter(neighbours, lambda x: shift(x["a"]) == shift(x["b"]))
    mask = F.call_function("shiftleft", F.lit(1), bits) - 1
    start = lambda x: x.bitwiseAND(mask).cast("int")
    covered = F.transform(repeated, lambda x: F.array(*[start(x[k]) + i for k in "ab" for i in range(3)]))
    return F.size(F.array_distinct(F.flatten(covered)))


def _distance(seen: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, between 0 and 1) of two arrays of shares."""

    def part(p: Column, q: Column) -> Column:
        pull = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return (pull(p) + pull(q)) / 2

    total = F.aggregate(F.zip_with(seen, reference, part), F.lit(0.0), lambda a, x: a + x)
    return F.when(total > 0, F.sqrt(total)).when(total.isNotNull(), 0.0)


def _by_language(tables: Mapping[str, object], lang: Column) -> Column:
    """The entry of the document's language, or null."""
    return F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])[lang]


def with_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str | None = "lang",
    into: str = "quality",
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_class_distance: float = 0.15,
    max_word_distance: float = 0.215,
    min_class_chars: int = 200,
    min_common_words: int = 200,
    classes: Mapping[str, float] = PROSE_CLASSES,
    common_words: Mapping[str, Mapping[str, float]] = COMMON_WORDS,
) -> DataFrame:
    """Add a struct column ``into`` with each document's counts, distances and verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows), ``class_distance``, ``word_distance`` (null when the text is
    too short or its language has no reference) and ``kept``.

    A null text counts as empty and is not kept. Every input row gives one output row with all its
    columns; rows are judged alone, so repeated rows get equal results. An existing column named
    ``into`` is replaced. ``lang=None`` leaves common words out.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    language = F.col(f"`{lang}`").cast("string") if lang else F.lit(None).cast("string")
    held = "__quality"
    put = lambda frame, **more: frame.withColumns({f"{held}_{k}": v for k, v in more.items()})
    col = lambda name: F.col(f"{held}_{name}")
    left_of = lambda name, pattern: F.length(F.regexp_replace(col(name), pattern, ""))

    out = put(docs, text=body, lang=language)
    out = put(out, flat=F.btrim(col("text"), F.lit(SPACES)))
    out = put(
        out,
        words=F.when(col("flat") == "", F.array().cast("array<string>")).otherwise(F.split(col("flat"), r"[ \t-\r]+")),
        lines=F.filter(F.split(col("text"), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
        chars=left_of("flat", r"[ \t-\r]++"),
        # all but small letters and digits: the other classes are counted in what is left
        rest=F.regexp_replace(col("flat"), r"[a-z \t-\r0-9\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}]++", ""),
    )
    out = put(
        out,
        bits=F.length(F.bin(F.size(col("words")))),
        symbols=left_of("rest", r"[^#*$%&|<>]++"),
        capitals=left_of("rest", r"[^\p{Lu}\p{Lt}]++"),
    )
    out = put(out, windows=_windows(col("words"), col("bits")))
    out = put(out, repeated=_covered(col("windows"), col("bits")))

    n_words = F.size(col("words"))
    failed = (n_words < min_words) | (col("repeated") > F.lit(max_repeated) * n_words)
    seen = {
        "capital": col("capitals"),
        "symbol": col("symbols"),
        "punctuation": F.length(col("rest")) - col("capitals") - col("symbols"),
        "plain": col("chars") - F.length(col("rest")),
    }
    out = put(
        out,
        classes=F.when(col("chars") >= min_class_chars, F.array(*[seen[k] / col("chars") for k in classes])),
        counts=F.when(
            n_words >= min_common_words,
            F.transform(
                _by_language({k: list(v) for k, v in common_words.items()}, col("lang")),
                lambda w: (n_words - F.size(F.array_remove(col("words"), w))) / n_words,
            ),
        ),
    )
    with_rest = lambda x: F.concat(x, F.array(F.lit(1.0) - F.aggregate(x, F.lit(0.0), lambda a, y: a + y)))
    shares = _by_language({k: list(v.values()) for k, v in common_words.items()}, col("lang"))
    out = put(
        out,
        class_distance=_distance(col("classes"), F.lit(list(classes.values()))),
        word_distance=_distance(with_rest(col("counts")), with_rest(shares)),
    )
    unlike = F.coalesce(col("class_distance") > max_class_distance, F.lit(False)) | F.coalesce(
        col("word_distance") > max_word_distance, F.lit(False)
    )
    verdict = F.struct(
        n_words.cast("long").alias("n_words"),
        col("chars").cast("long").alias("word_chars"),
        col("symbols").cast("long").alias("n_symbols"),
        (F.size(col("lines")) - F.size(F.array_distinct(col("lines")))).cast("long").alias("n_dup_lines"),
        col("repeated").cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        col("class_distance").alias("class_distance"),
        col("word_distance").alias("word_distance"),
        (~failed & ~unlike).alias("kept"),
    )
    out = out.withColumn(into, computed_once(verdict))
    return out.drop(*[c for c in out.columns if c.startswith(f"{held}_")])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict for every document of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return with_quality(docs).select("doc_id", "quality.*")
