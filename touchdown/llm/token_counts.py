"""Exact token counts for every context limit, from one histogram.

Documents are encoded once and counted by length. All questions about totals,
quantiles and truncation are then sums over the histogram, which has a row for
each length that occurs: its size depends on the longest text, not on the
number of documents.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.byte_bpe import PATTERN
from touchdown.llm.corpus import small_batches


@functools.lru_cache(maxsize=1)
def _encoding(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, rank_path: str) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` of that length; null texts have length 0."""
    with open(rank_path, "rb") as f:
        sent = small_batches(docs.sparkSession).sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(sent.value)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.groupBy(tokens(F.col("text").cast("string")).alias("n_tokens")).agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the corpus.

    For ``n_tokens`` as the limit: ``documents`` of exactly this length,
    ``documents_within`` the limit and their share (``quantile``: the length is
    that quantile), ``documents_cut``, ``tokens_within`` of the documents that
    fit, ``tokens_kept`` when longer ones are cut at the limit, and
    ``tokens_lost`` by that. Between two occurring lengths only tokens_kept
    changes, by ``documents_cut`` a token. An empty histogram gives no rows.
    """
    sums = histogram.selectExpr(
        "*",
        "sum(documents) OVER (ORDER BY n_tokens) AS documents_within",
        "sum(documents * n_tokens) OVER (ORDER BY n_tokens) AS tokens_within",
        "sum(documents) OVER (ORDER BY n_tokens DESC) - documents AS documents_cut",
        "sum(documents * n_tokens) OVER (ORDER BY n_tokens DESC) - documents * n_tokens AS tokens_cut",
    )
    return sums.selectExpr(
        "n_tokens",
        "documents",
        "documents_within",
        "documents_within / (documents_within + documents_cut) AS quantile",
        "documents_cut",
        "tokens_within",
        "tokens_within + n_tokens * documents_cut AS tokens_kept",
        "tokens_cut - n_tokens * documents_cut AS tokens_lost",
    )
