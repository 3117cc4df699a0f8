"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is read into its leaf blocks in order. Each block is described by its ancestor tags, the words
of their class and id names, and its own text (length, share of links, closing punctuation). The
model labels the whole sequence at once with Viterbi decoding, so a doubtful block follows its
neighbours. It is trained on labelled pages; ``labelled_pages`` composes them from common page parts.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page's text.
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "select", "textarea", "iframe", "svg", "object"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SECTIONS = {"article", "aside", "body", "footer", "form", "header", "main", "nav", "section"}
#: An opening tag on the left ends an open element of the same set on its own level.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that leave an open head open; anything else begins the body.
IN_HEAD = {"base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"}
MARK = "data-main"


class _Blocks(HTMLParser):
    """Collects (text, features, marked) of every leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...], bool]] = []
        # what is open, kept up with the stack: a page may leave thousands of elements open
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.outer: list[str] = []
        self.sections: list[str] = []
        self.marks = self.unseen = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, list[str], bool]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self._features(text), self.marks > 0))
        self.parts, self.linked = [], 0

    def _open(self, tag: str, words: tuple[str, ...], marked: bool) -> None:
        self.stack.append((tag, words, marked))
        self.tags[tag] += 1
        self.around.update(f"name:{w}" for w in words)
        self.marks += marked
        self.unseen += tag in UNSEEN
        if tag not in INLINE:
            self.outer.append(tag)
            self.around[f"in:{tag}"] += 1
        if tag in SECTIONS:
            self.sections.append(tag)

    def _close(self, first: int) -> None:
        """Close the open elements from number ``first`` on."""
        while len(self.stack) > first:
            tag, words, marked = self.stack.pop()
            self.tags[tag] -= 1
            ended = [f"name:{w}" for w in words]
            self.marks -= marked
            self.unseen -= tag in UNSEEN
            if tag not in INLINE:
                self.outer.pop()
                ended.append(f"in:{tag}")
            if tag in SECTIONS:
                self.sections.pop()
            for feature in ended:
                self.around[feature] -= 1
                if not self.around[feature]:
                    del self.around[feature]

    def _end_head(self) -> None:
        """A head may lack its end tag: the first thing that cannot stand in it ends it."""
        if self.stack and self.stack[-1][0] == "head":
            self._close(len(self.stack) - 1)

    def _features(self, text: str) -> list[str]:
        tag, near = ((open_tags or ["none"])[-1] for open_tags in (self.outer, self.sections))
        found = {f"tag:{tag}", f"near:{near}", *self.around}
        found.add(f"length:{min(8, len(text).bit_length())}")
        found.add(f"linked:{min(3, 4 * self.linked // len(text))}")
        found.add(f"closed:{text[-1] in '.!?:;…。”\"'}")
        found.add(f"rights:{'©' in text[:40]}")
        return sorted(found)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
        else:
            self._end_block()
            ended = ENDS.get(tag, ())
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in ended:
                    self._close(i)
                    break
                if not ended or self.stack[i][0] not in INLINE:
                    break
        if tag not in EMPTY:
            named = dict(attrs)
            words = re.findall("[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
            self._open(tag, tuple(words), MARK in named)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        if not self.tags[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close(i)
                return
            if tag in INLINE and self.stack[i][0] not in INLINE:
                return

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.tags["a"]:
                self.linked += len(data.strip())


def text_blocks(html: str) -> list[tuple[str, list[str], bool]]:
    """Text, features and training mark of each block of a page, in page order."""
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    """Made-up pages for training, composed at random from common page parts.

    The parts that hold the article carry the attribute ``data-main``. Words are random letters, so
    nothing can be learned from the vocabulary.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9)))
    some = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    sentence = lambda a=3, b=40: some(a, b).capitalize() + rng.choice(".....!?  ").strip()
    links = lambda tag="li": "".join(f'<{tag}><a href="#">{some(1, 3)}</a></{tag}>' for _ in range(rng.randint(2, 8)))
    named = lambda names: rng.choice(["class", "id"]) + f'="{rng.choice(names)}"'
    box = lambda names, body, tags=("div", "section", "aside"): (lambda t: f"<{t} {named(names)}>{body}</{t}>")(rng.choice(tags))

    menu = lambda: rng.choice([f"<nav><ul>{links()}</ul></nav>", box(["menu", "navbar", "main-menu", "breadcrumb", "nav links"], f"<ul>{links()}</ul>", ("div", "ul"))])
    header = lambda: rng.choice([f"<header><h1>{some(1, 4)}</h1><p>{sentence(2, 9)}</p></header>", box(["header", "site-header", "masthead", "top-bar"], f"<p>{sentence(2, 9)}</p>")])
    advert = lambda: box(["ad", "ads", "advert", "banner", "promo", "sponsored", "ad-slot"], rng.choice([sentence(2, 25), f"<p>{sentence(2, 25)}</p>"]))
    notice = lambda: box(["cookie", "notice", "consent", "cookie-banner", "alert", "gdpr notice"], f"<p>{sentence(5, 25)}</p><button>{word()}</button>")
    form = lambda: rng.choice([f"<form><label>{some(1, 3)}</label><input><button>{word()}</button></form>", box(["newsletter", "subscribe", "search", "login"], f"<form><p>{sentence(3, 15)}</p><input></form>")])
    sidebar = lambda: rng.choice([f"<aside><h3>{some(1, 4)}</h3><p>{sentence()}</p></aside>", box(["sidebar", "widget", "related", "side", "recommended"], f"<h3>{some(1, 4)}</h3><ul>{links()}</ul><p>{sentence()}</p>")])
    footer = lambda: rng.choice([f"<footer>&copy; {some(1, 3)} &middot; {sentence()}</footer>", box(["footer", "site-footer", "copyright", "legal"], f"<p>&copy; {sentence(2, 25)}</p>"), f"<footer><p>{sentence()}</p></footer>"])
    comments = lambda: box(["comments", "comment-list", "comment", "replies", "discussion comments"], "".join(f"<{t}>{sentence()}</{t}>" for t in rng.choices(["p", "div", "li"], k=rng.randint(1, 6))))

    def article() -> str:
        parts = [f"<h1 {MARK}>{some(1, 9)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            tag = rng.choice(["p"] * 8 + ["h2", "blockquote", "ul", "pre", "div", "table"])
            text = " ".join(sentence() for _ in range(rng.choice([1, 1, 2, 5])))
            if tag == "ul":
                text = "".join(f"<li>{sentence(1, 12)}</li>" for _ in range(rng.randint(1, 5)))
            if tag == "table":
                text = f"<tr><td>{some(1, 4)}</td><td>{some(1, 4)}</td></tr>"
            parts.append(f"<{tag} {MARK}>{text}</{tag}>")
            if rng.random() < 0.06:
                parts.append(rng.choice([advert, sidebar, form])())
        if rng.random() < 0.15:
            parts.append(comments())
        opening, closing = rng.choice(
            [("<article>", "</article>")] * 4
            + [("<main>", "</main>"), ("<main><article>", "</article></main>"), ("<div>", "</div>")]
            + [(f'<div {named(["content", "post", "entry-content", "article-body", "story", "main", "text"])}>', "</div>")] * 3
        )
        return opening + "".join(parts) + closing

    pages = []
    for _ in range(n):
        before = [f() for f in (notice, header, menu, advert) if rng.random() < 0.55]
        after = [f() for f in (comments, sidebar, form, advert, footer) if rng.random() < 0.5]
        pages.append("<html><body>" + "".join([*before, article(), *after]) + "</body></html>")
    return pages


class BlockTagger:
    """Two-label linear-chain CRF: label 1 is main text."""

    def __init__(self, weights: dict[str, tuple[float, float]], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    @classmethod
    def trained(cls, pages: list[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> BlockTagger:
        """Fit by stochastic gradient ascent on the likelihood of the label sequences."""
        sequences = [[(features, int(main)) for _, features, main in text_blocks(p)] for p in pages]
        index: dict[str, int] = defaultdict(lambda: len(index))
        data = [([np.array([index[f] for f in features]) for features, _ in s], np.array([y for _, y in s])) for s in sequences if s]
        w, t = np.zeros((len(index), 2)), np.zeros((2, 2))
        w2, t2 = np.full_like(w, 1e-6), np.full_like(t, 1e-6)
        order = np.random.default_rng(0)
        add = np.logaddexp
        for _ in range(rounds):
            for k in order.permutation(len(data)):
                rows, y = data[k]
                n = len(rows)
                score = np.array([w[r].sum(0) for r in rows])
                ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = score[0]
                for i in range(1, n):
                    ahead[i] = score[i] + add(ahead[i - 1, 0] + t[0], ahead[i - 1, 1] + t[1])
                for i in range(n - 2, -1, -1):
                    back[i] = add(t[:, 0] + score[i + 1, 0] + back[i + 1, 0], t[:, 1] + score[i + 1, 1] + back[i + 1, 1])
                total = add(*ahead[-1])
                off = np.eye(2)[y] - np.exp(ahead + back - total)
                dt = np.zeros((2, 2))
                for i in range(1, n):
                    dt[y[i - 1], y[i]] += 1
                    dt -= np.exp(ahead[i - 1][:, None] + t + score[i] + back[i] - total)
                g = np.zeros_like(w)
                for r, d in zip(rows, off, strict=True):
                    g[r] += d
                g -= decay * w
                w2 += g * g
                t2 += dt * dt
                w += rate * g / np.sqrt(w2)
                t += rate * dt / np.sqrt(t2)
        return cls({f: tuple(w[i].tolist()) for f, i in index.items()}, t.tolist())

    def labels(self, features: list[list[str]]) -> list[int]:
        """The likeliest label sequence (Viterbi); ties fall to boilerplate."""
        (t00, t01), (t10, t11) = self.steps
        none, a, b, back = (0.0, 0.0), 0.0, 0.0, []
        for i, names in enumerate(features):
            known = [self.weights.get(f, none) for f in names]
            s0, s1 = sum(k[0] for k in known), sum(k[1] for k in known)
            if i:
                back.append((b + t10 > a + t00, b + t11 > a + t01))
                a, b = s0 + max(a + t00, b + t10), s1 + max(a + t01, b + t11)
            else:
                a, b = s0, s1
        out = [int(b > a)] if features else []
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]

    def main_text(self, html: str) -> str:
        blocks = text_blocks(html)
        labels = self.labels([f for _, f, _ in blocks])
        return "\n\n".join(text for (text, _, _), label in zip(blocks, labels, strict=True) if label)


@lru_cache(maxsize=1)
def default_tagger() -> BlockTagger:
    return BlockTagger.trained(labelled_pages())


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text", tagger: BlockTagger | None = None) -> DataFrame:
    """Add the main text of each page: its blocks in page order, joined by an empty line.

    White space within a block is one space and character references are decoded. Null, empty and
    article-free pages give an empty text. Rows are independent; all columns stay, but one named
    ``into`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    @F.pandas_udf("string")
    def extract(rows: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(x) if x else "" for x in rows], dtype=object)

    return pages.withColumn(into, extract.asNondeterministic()(F.col(f"`{html}`").cast("string")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder's ``pages`` table."""
    pages = with_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
