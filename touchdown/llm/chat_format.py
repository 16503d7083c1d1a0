"""Chat transcripts as training windows within a token budget.

Prefix sums of the turns' token counts lay a conversation out on a line that is
divided into spans of equal room. The turns inside a span make a window; a turn
that crosses a border makes one of its own. No turn is ever cut, and which
window a turn belongs to follows from its prefix sum alone.

A window starts with the conversation's system turn and as many of the turns
before it as fit into the history budget. These repeated turns are context
only: the loss mask covers each assistant text once, in the window it is new in.

In a window's text a turn is ``<|role|>text<|end|>``. A backslash goes before
every backslash and before the bar of every ``<|`` and ``|>`` in roles and texts,
so a text can't imitate a marker and reads back unchanged.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.byte_bpe import PATTERN
from touchdown.llm.corpus import small_batches, staged

BUDGET = 2048  # tokens a window may hold, unless a single turn or the system turn is longer
HISTORY = 512  # of them, tokens of repeated turns
MARKER_TOKENS = 8  # what a turn's markers count for
BLOCK_TURNS = 256  # turns whose prefix sums one task computes

_MARKS = re.compile(r"\\|\|(?:(?=>)|(?<=<\|))")
_TURN = re.compile(r"<\|((?:[^\\|]|\\.|\|(?!>))*)\|>((?:[^\\<]|\\.|<(?!\|))*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _MARKS.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(window: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a window's text was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


@functools.lru_cache(maxsize=1)
def _encoding(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _placed(turns: DataFrame, rank_path: str) -> DataFrame:
    """Turns with their token count and ``start``, the tokens before them in their conversation.

    Sums run within blocks of turns first and over the blocks' totals then, so
    the longest conversation is spread over many tasks.
    """
    with open(rank_path, "rb") as f:
        sent = small_batches(turns.sparkSession).sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(e) for e in map(_encoding(sent.value).encode_ordinary, texts)], dtype="int64")

    plain = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counted = plain.withColumn("tokens", tokens("text") + MARKER_TOKENS).selectExpr("*", f"floor(turn / {BLOCK_TURNS}) AS block")
    inner = counted.selectExpr(
        "*",
        "sum(tokens) OVER (PARTITION BY conv_id, block ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING) - tokens AS inner_start",
        "row_number() OVER (PARTITION BY conv_id, block ORDER BY turn, role, text) AS nth",
    )
    totals = counted.groupBy("conv_id", "block").agg(F.sum("tokens").alias("total"))
    before = totals.selectExpr("conv_id AS c", "block AS b", "sum(total) OVER (PARTITION BY conv_id ORDER BY block) - total AS before")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))
    return inner.join(before, same).selectExpr("conv_id", "block", "nth", "role", "text", "tokens", "before + inner_start AS start")


def format_windows(turns: DataFrame, rank_path: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``; a row a turn) into windows.

    Returns ``conv_id``, ``window`` (rising), ``formatted`` text, ``repeated``
    (number of leading turns that only repeat earlier ones) and ``loss``, the
    character spans [start, end) that the loss mask covers. Null roles, texts
    and turn numbers count as empty, empty and first. Rows with equal turn
    numbers are ordered by role and text, and repeated rows are turns each.
    Rows without ``conv_id`` are one conversation.
    """
    room = budget - history
    placed = _placed(turns, rank_path)
    system = placed.where("role = 'system' AND start = 0").selectExpr("conv_id AS c", f"least(tokens, {room // 2}) AS reserved")
    known = placed.join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
    spans = known.withColumn("room", F.lit(room) - F.coalesce("reserved", F.lit(0)))
    own = spans.selectExpr("*", "floor(start / room) AS span", "floor((start + tokens - 1) / room) AS last_span").selectExpr(
        "*", "2 * span + int(last_span > span) AS window"
    )
    own = staged(own, "placed-turns")
    firsts = own.groupBy("conv_id", "window").agg(F.min("start").alias("first")).selectExpr("conv_id AS c", "window AS w", "first")
    # History is shorter than a span, so a turn can recur only in the windows of its span and the next ones.
    later = own.withColumn("w2", F.explode(F.expr("sequence(window + 1, 2 * last_span + 3)")))
    recalled = later.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("w2") == F.col("w"))).where(
        (F.col("first") - F.col("start") <= history) & (F.col("start") < F.col("first")) & ~((F.col("role") == "system") & (F.col("start") == 0))
    )
    leading = own.where("role = 'system' AND start = 0").join(firsts.where("w > 0 AND first > 0"), F.col("conv_id").eqNullSafe(F.col("c")))
    turn = F.struct("block", "nth", "role", "text")
    parts = own.select("conv_id", "window", F.lit(1).alias("new"), turn.alias("turn"))
    for repeated in (recalled, leading):
        parts = parts.union(repeated.select("conv_id", F.col("w").alias("window"), F.lit(0).alias("new"), turn.alias("turn")))
    # A window holds at most its budget of turns, each of at least MARKER_TOKENS.
    windows = parts.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(F.struct("new", "turn"))).alias("turns"))

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for turns in batch["turns"]:
                text, loss = "", []
                for t in turns:
                    role, body = t["turn"]["role"], escape(t["turn"]["text"])
                    text += f"<|{escape(role)}|>"
                    if t["new"] and role == "assistant":
                        loss.append([len(text), len(text) + len(body)])
                    text += f"{body}<|end|>"
                rows.append((text, sum(not t["new"] for t in turns), loss))
            done = pd.DataFrame(rows, columns=["formatted", "repeated", "loss"])
            yield pd.concat([batch[["conv_id", "window"]].reset_index(drop=True), done], axis=1)

    return windows.mapInPandas(assemble, "conv_id long, window long, formatted string, repeated int, loss array<array<int>>")
