"""BPE encoding and decoding with cuts that no token can cross.

A merge only ever produces tokens of the vocabulary. Two neighbouring bytes that stand next to each
other in no token are therefore never merged, however long the text around them is, and the text can
be cut between them for certain. The fragments are encoded alone and their ids are put together.
Fragments are short and repeat often, so each task keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Words whose ids a task remembers, and characters of text that it splits into words at a time.
REMEMBERED, AT_ONCE = 200_000, 2_000_000

#: Up to here all versions of Unicode agree on what is a letter.
LATIN_END = "\u0250"

#: Unicode white space; str.split() also splits at the four information separators.
SPACE, SEPARATORS = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1), regex.compile(r"[\x1c-\x1f]")


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    own = [b for b in range(256) if chr(b).isprintable() and b != 32]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class FragmentEncoder:
    """Encodes like the tokenizer of a ``tokenizers`` JSON description, fragment by fragment.

    For a byte-level BPE model whose pre-tokenizer keeps the matches of one pattern and never joins
    text across white space. Special tokens found in a text become their ids; truncation and padding
    are unused.
    """

    def __init__(self, description: str):
        told = json.loads(description)
        model = told["model"]
        whole = Tokenizer.from_str(description)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.words = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        self.last = Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix or None))
        for x in (self.inner, self.last):
            x.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        bare = [t.removesuffix(self.suffix) if self.suffix else t for t in model["vocab"]]
        self.joined = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.visible = _visible_bytes()
        ids = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.tokens = pa.array([ids.get(i) for i in range(max(ids) + 1)], pa.string())
        self.seen: dict[str, bytes] = {}  # ids as 32-bit integers

    def fragments(self, word: str) -> list[str]:
        """Cut a pre-token wherever its two neighbouring bytes occur side by side in no token."""
        joined = self.joined
        cuts = [i + 1 for i in range(len(word) - 1) if word[i : i + 2] not in joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    @staticmethod
    def _encoded(tokenizer: Tokenizer, fragments: Iterable[str]) -> dict[str, bytes]:
        """Ids of each fragment, encoded side by side as words of one text."""
        fragments = list(dict.fromkeys(fragments))
        told = tokenizer.encode(" ".join(fragments), add_special_tokens=False)
        ends = (4 * np.cumsum(np.bincount(np.array(told.word_ids, np.int64), minlength=len(fragments)))).tolist()
        ids = np.array(told.ids, np.int32).tobytes()
        return {f: ids[a:b] for f, a, b in zip(fragments, [0, *ends], ends, strict=False)}

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode those words between white space that are new."""
        new = {}
        for chunk in set(chunks) - self.seen.keys():
            text = chunk.lower() if chunk.isascii() else self.normalizer.normalize_str(chunk)
            if max(text, default="") < LATIN_END:  # the same split, much faster
                words = [w.encode().decode("latin-1").translate(self.visible) for w in self.words.findall(text)]
            else:
                words = [w for w, _ in self.pre_tokenizer.pre_tokenize_str(text)]
            new[chunk] = [self.fragments(w) for w in words]
        inner = self._encoded(self.inner, (f for words in new.values() for w in words for f in w[:-1]))
        last = self._encoded(self.last, (w[-1] for words in new.values() for w in words))
        for chunk, words in new.items():
            self.seen[chunk] = b"".join([x for w in words for x in (*(inner[f] for f in w[:-1]), last[w[-1]])])

    def _pieces(self, text: str) -> list[str]:
        if "<" in text and self.specials.search(text):
            found = self.specials.findall(text)
            plain = [self._pieces(x) for x in self.specials.split(text)]
            return plain[0] + [y for t, rest in zip(found, plain[1:], strict=True) for y in (t, *rest)]
        return [x for x in SPACE.split(text) if x] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        ends = np.cumsum([0, *map(len, texts)]) // AT_ONCE
        cuts = [0, *np.flatnonzero(np.diff(ends[:-1])) + 1, len(texts)] if texts else [0, 0]
        return pa.concat_arrays([self._encode(texts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])

    def _encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.seen) > REMEMBERED or not self.seen:
            self.seen = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        split = [self._pieces(t) for t in texts]
        self.learn(chain.from_iterable(split))
        get = self.seen.__getitem__
        parts = [b"".join(map(get, chunks)) for chunks in split]
        offsets = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.frombuffer(b"".join(parts), np.int32))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each row's ids, special ones included, joined by spaces."""
        tokens = self.tokens.take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.cumsum(np.r_[0, lengths]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


@lru_cache(maxsize=2)
def _encoder(name: str) -> FragmentEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return FragmentEncoder(f.read())


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the tokenizer's file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def with_ids(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array column; a null or empty text has none."""
    name = _shipped(docs.sparkSession, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoder(name).encode([t or "" for t in texts.to_pylist()])

    return docs.withColumn(into, encode.asNondeterministic()(F.col(f"`{text}`").cast("string")))


def with_decoded(docs: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array column of token ids stands for; null ids give an empty text."""
    name = _shipped(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _encoder(name).decode(rows)

    return docs.withColumn(into, decode(F.col(f"`{ids}`")))


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-end BPE vocabulary in a tokenizer folder, ``TOKENIZER_DIR`` if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document in the folder."""
    path = tokenizer or word_tokenizer()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = with_decoded(with_ids(docs, path).drop("text"), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
