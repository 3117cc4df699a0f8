"""Personal data in texts: direct identifiers, and terms that give a protected entity away.

Emails, IP addresses, payment cards and phone numbers are found by pattern. Other words can identify
a person as well: a term that hardly ever occurs without the same entity tells a reader who is
meant. An entity is a set of identifiers that stand in the same texts. Over the whole corpus, the
information a term gives about an entity is estimated from how often both stand in the same text:

    disclosure = n(term, entity) / (n(term) + doubt)

where ``n`` counts different texts. It is how surely the term tells the entity, if it may also stand in
``doubt`` texts that nobody has seen. Texts about other things change nothing in it. An ordinary word
needs two texts with the entity before it counts; a word written like a name inside a sentence is less
doubtful, so one text is enough. Terms above one threshold are generalised to a mark, those above a
higher one removed. Copies of a text count once, so they prove nothing.

All of it is DataFrame expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.batches import computed_once, unused_name
from layercake.session import fresh_path

# Each pattern finds leftmost matches. A run of characters is entered only at its start or where the
# last match ended (\G), and never given back (++), so long runs cost no more than one look.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth a look.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -]{14}", "phone": "[+][0-9]"}
#: Kinds of words that give an entity away, by what is done to them.
ACTIONS = {"generalise": "term", "remove": "removed"}
SPAN = "struct<kind: string, start: int, end: int, value: string>"
#: What may not stand beside a word, so that parts of addresses and codes are no words.
BEFORE, BEHIND = r"(?<![\p{L}\p{N}@._%+-])", r"(?![\p{L}\p{N}@_%+-])"
#: Texts without the entity that an ordinary word, or a name, is taken to stand in besides those seen.
DOUBT, NAME_DOUBT = 0.7, 0.5
#: A capital inside a sentence.
NAME = r"(?<=[\p{L}\p{N},;:]\s)\p{Lu}\p{L}*+" + BEHIND


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?<![0-9])0*+(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?![0-9])")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind_of: Callable[[Column], Column]) -> Column:
    """Matches of a pattern that have a kind, as spans; starts are summed up from the pieces between matches."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(F.split(text, pattern), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    steps = F.filter(steps, lambda s: s["value"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        kind = kind_of(step["value"])
        span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        spans = F.when(kind.isNotNull(), F.array_append(state["spans"], span.cast(SPAN))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(steps, start, add, lambda state: state["spans"])


def identifier_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, cards and phone numbers, by kind and start; ends are exclusive."""
    none = F.array().cast(f"array<{SPAN}>")
    spans = []
    for kind, pattern in PATTERNS.items():
        valid = partial(_valid, kind)
        found = _located(text, F.lit(pattern), lambda value, kind=kind, valid=valid: F.when(valid(value), kind))
        spans.append(F.when(text.rlike(HINTS[kind]), found).otherwise(none))
    return F.concat(*spans)


def _word(min_chars: int) -> Column:
    return F.lit(BEFORE + rf"\p{{L}}{{{min_chars},}}+" + BEHIND)


def _terms(text: str, min_chars: int) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(F.col(text), _word(min_chars), F.lit(0)), F.lower))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def revealing_terms(texts: DataFrame, generalise: float = 0.65, remove: float = 0.9, min_chars: int = 3) -> DataFrame:
    """Terms that disclose an entity: ``term``, ``disclosure`` and ``action``.

    ``texts`` has the columns ``text`` and ``key``, a hash of the text. A term is a word of at least
    ``min_chars`` letters. What stands in half of all texts or more, such as the address of a site's
    owner, is no entity to protect.
    """
    n_texts = F.lit(texts.agg(F.approx_count_distinct("key", 0.01)).first()[0])
    copies = _stored(texts.groupBy("key").agg(F.count("*").alias("copies")).filter("copies > 1"), "copies")
    marked = texts.withColumn("found", computed_once(identifier_spans(F.col("text")))).filter(F.size("found") > 0)
    names = F.transform(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), F.lower)
    marked = marked.select("key", _terms("text", min_chars).alias("terms"), names.alias("names"), F.array_distinct("found.value").alias("found"))
    marked = _stored(marked.dropDuplicates(["key"]), "marked")

    # identifiers that stand in the same texts have all counts in common, so they are one entity
    places = marked.select("key", F.explode("found").alias("identifier"))
    texts_of = places.groupBy("identifier").agg(
        F.count("*").alias("n_entity"), F.bit_xor("key").alias("a"), F.bit_xor(F.xxhash64("key")).alias("b")
    )
    entities = places.join(texts_of, "identifier").select("key", "n_entity", "a", "b").distinct()
    pairs = entities.filter(2 * F.col("n_entity") <= n_texts).join(marked, "key").select("a", "b", "names", F.explode("terms").alias("term"))
    named = F.bool_and(F.array_contains("names", F.col("term"))).alias("named")
    pairs = pairs.groupBy("a", "b", "term").agg(F.count("*").alias("n_both"), named)

    share = (1 / F.coalesce("copies", F.lit(1))).alias("share")
    seen = texts.join(copies, "key", "left").select(share, F.explode(_terms("text", min_chars)).alias("term"))
    of_term = seen.groupBy("term").agg(F.sum("share").alias("n_term"))
    disclosure = F.col("n_both") / (F.col("n_term") + F.when(F.col("named"), NAME_DOUBT).otherwise(DOUBT))
    told = pairs.join(of_term, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure")).filter(F.col("disclosure") >= generalise)
    return told.withColumn("action", F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise"))


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", min_chars: int = 3, **thresholds) -> DataFrame:
    """Add all spans of personal data in each text as an array of structs, by kind and start.

    Fields: ``kind`` (email, ip, card, phone, term for a word to generalise or removed for one to
    remove), ``start``, ``end`` (code points, exclusive) and ``value``. Null and empty texts have none. All rows and other columns stay; a column named ``into`` is replaced.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(body.alias("text")).withColumn("key", F.xxhash64("text"))
    terms = _stored(revealing_terms(texts, min_chars=min_chars, **thresholds), "terms")
    held = texts.select("key", F.explode(_terms("text", min_chars)).alias("term")).join(terms, "term")
    listed = [F.collect_set(F.when(F.col("action") == action, F.col("term"))).alias(action) for action in ACTIONS]
    key, words = unused_name(docs, "key"), unused_name(docs, "words")
    held = _stored(held.groupBy(F.col("key").alias(key)).agg(F.struct(*listed).alias(words)), "held")

    def kind_of(word: Column) -> Column:
        kinds = [F.when(F.array_contains(F.col(words)[action], F.lower(word)), kind) for action, kind in ACTIONS.items()]
        return F.coalesce(*kinds)

    told = F.when(F.col(words).isNotNull(), _located(body, _word(min_chars), kind_of)).otherwise(F.array().cast(f"array<{SPAN}>"))
    marked = docs.withColumn(key, F.xxhash64(body)).join(held, key, "left")
    return marked.withColumn(into, computed_once(F.concat(identifier_spans(body), F.sort_array(told)))).drop(key, words)


def without_personal_data(docs: DataFrame, text: str = "text", **thresholds) -> DataFrame:
    """Replace every span of personal data in the texts by its kind in angle brackets, or by nothing if it is to be removed.

    Where spans overlap, the one that starts first and then the longest counts, and the rest of the
    others goes with it. Texts without personal data, null ones included, stay as they are.
    """
    held = unused_name(docs, "spans")
    marked = with_personal_data(docs, text, held, **thresholds)
    body = F.col(f"`{text}`")
    spans = F.sort_array(F.transform(held, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def put(state: Column, s: Column) -> Column:
        end = -s["end"]
        mark = F.when(s["kind"] == ACTIONS["remove"], "").otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        added = F.concat(state["text"], F.substring(body, state["at"] + 1, s["start"] - state["at"]), mark)
        return F.struct(
            F.greatest(state["at"], end).alias("at"), F.when(s["start"] >= state["at"], added).otherwise(state["text"]).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(spans, start, put, lambda state: F.concat(state["text"], F.substring(body, state["at"] + 1, F.length(body))))
    return marked.withColumn(text, F.when(F.size(held) > 0, clean).otherwise(body)).drop(held)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of the folder's ``documents`` table."""
    docs = with_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda *kinds: F.size(F.filter("spans", lambda s: s["kind"].isin(*kinds))).cast("long").alias(f"n_{kinds[0]}")
    return docs.select(
        "doc_id",
        *[count(k) for k in PATTERNS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        count(*ACTIONS.values()),
    )
