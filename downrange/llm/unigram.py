"""Unigram baseline for the context-mixing model, using exact counts and add-one smoothing."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import RaggedArray
from downrange.llm.blocks import bucket_count, count_keys
from downrange.llm.frames import total_text_bytes, unique_column_name
from downrange.llm.lookups import Lookup, add_totals
from downrange.llm.words import WordSpans, encode_utf8
from downrange.workspace import materialize

_BYTES_PER_BROADCAST_WORD = 16


def unigram_scores(
    documents: DataFrame,
    train_docs: DataFrame,
    broadcast_words: int = 500_000,
    **extra_lookups: Lookup,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. The score is the sum
    of log10((c + 1) / (N + V + 1)), where c is the token's count in the training set, N the total
    training token count and V the vocabulary size. A token is known if c > 0. Null texts are
    treated as empty, rows are scored independently, and existing columns with these names are
    overwritten. Totals for ``extra_lookups`` are computed in the same pass.
    """
    text_bytes, n_docs = train_docs.agg(total_text_bytes(), F.count("*")).first()
    n_buckets = bucket_count(text_bytes / _BYTES_PER_BROADCAST_WORD)
    counts = materialize(
        count_keys(train_docs, lambda texts: _words(texts).values, n_buckets)
    )
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    train_tokens = n_words + n_docs
    vocab_size = n_distinct + (n_docs > 0)

    temp_col = unique_column_name(documents, "_words")
    log_counts = Lookup(
        _words,
        counts.withColumn("weight", F.log10(F.col("count") + 1)),
        broadcast_words,
    )
    n_tokens = F.col(temp_col)["keys"] + 1
    log_numerator = F.col(temp_col)["total"] + math.log10(n_docs + 1)
    return (
        add_totals(documents, {temp_col: log_counts, **extra_lookups}, keep_text=False)
        .withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": F.col(temp_col)["found"] + int(n_docs > 0),
                "train_tokens": F.lit(train_tokens).cast("long"),
                "base_score": log_numerator
                - n_tokens * math.log10(train_tokens + vocab_size + 1),
            }
        )
        .drop(temp_col)
    )


def _words(texts: pa.Array) -> RaggedArray:
    words = WordSpans.of(encode_utf8(pc.ascii_lower(texts)))
    return RaggedArray(words.hashes(), words.offsets)
