"""Conversations as training text: marked turns, escaped contents and a loss flag per segment.

A template declares the markers, the roles that are trained on and which role may follow which. The
turn order is checked as a finite-state machine whose state is the role last seen, so each turn
needs only the turn before it. Control strings inside a text are broken up with an escape character;
``unescape`` gives the text back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around each turn, trained roles and the allowed successors of each role."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    escape: str = "\\"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Strings that must not appear in a text as they stand.
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escaped(self, text: Column) -> Column:
        """Double the escape character and put one behind the first character of each control string."""
        mark = self.escape.replace("\\", "\\\\")
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        found = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self.controls)
        return F.regexp_replace(text, found, mark)

    def unescape(self, text: str) -> str:
        e = re.escape(self.escape)
        return re.sub(f"{e}({e})?", lambda m: m[1] or "", text)

    def read_turn(self, written: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = written.removeprefix(self.opening).removesuffix(self.closing).partition(self.after_role)
        return self.unescape(role), self.unescape(text)


def format_turns(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``role``, ``in_order`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Segments
    are structs of ``text`` and ``loss``: the marker before the text, the escaped text and the marker
    behind it. Turns are ordered by turn, role and text, so ties and repeated rows have one defined
    order and all stay; a null turn comes first. Null roles and texts count as empty, rows without
    a conversation id form one conversation. ``in_order`` tells whether the role may follow the one
    before it.
    """
    t = template or ChatTemplate()
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = [f"{a}\n{b}" for a, following in t.follows.items() for b in following]
    state = F.coalesce(F.lag("role").over(order), F.lit(START))
    # a line break inside a role would end it early, so it is escaped away with the control strings
    role = F.replace(t.escaped(F.col("role")), F.lit(t.after_role), F.lit(" "))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        "role",
        F.concat_ws("\n", state, "role").isin(allowed).alias("in_order"),
        F.array(
            segment(F.concat(F.lit(t.opening), role, F.lit(t.after_role)), F.lit(False)),
            segment(t.escaped(F.col("text")), F.col("role").isin(*t.trained)),
            segment(F.lit(t.closing), F.lit(False)),
        ).alias("segments"),
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation with digests of what reads back from its formatted turns.

    Conversations stream through their task turn by turn, so one of any length needs no memory for
    more than a batch. ``in_order`` is true when every turn may follow the one before it.
    """
    t = template or ChatTemplate()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, rows = None, None, []

        def end_conversation() -> None:
            n, whole, chars, trained, written, valid = state
            rows.append((current[0], n, whole.hexdigest(), chars, trained.hexdigest(), written, valid))

        def finished() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
            rows.clear()
            return out

        for batch in batches:
            for conv_id, in_order, segments in zip(batch["conv_id"], batch["in_order"], batch["segments"], strict=True):
                key = (None if pd.isna(conv_id) else int(conv_id),)
                if key != current:
                    if current is not None:
                        end_conversation()
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                role, text = t.read_turn("".join(s["text"] for s in segments))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                for s in segments:
                    state[4] += len(s["text"])
                    if s["loss"]:
                        plain = t.unescape(s["text"])
                        state[2] += len(plain)
                        state[3].update(plain.encode())
                state[5] &= bool(in_order)
            if rows:
                yield finished()
        if current is not None:
            end_conversation()
            yield finished()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    # the window has put each conversation into one partition; only the order remains to be stated
    formatted = format_turns(turns, t).select("conv_id", "position", "in_order", "segments")
    return formatted.sortWithinPartitions("conv_id", "position").mapInPandas(digest, schema)
