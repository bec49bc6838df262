"""Preprocessing for text generation requests with ``prompt_id`` and ``prompt`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.functions.arrays import clamp_negative_ids, count_occurrences, tail
from lexishard.functions.text import join_lines, trim
from lexishard.operators.encoding import UNKNOWN, Vocabulary

PROMPT_KEY = ["prompt_id"]
DEFAULT_PROMPT = "Hello"


def deduplicate_prompts(raw_prompts: DataFrame) -> DataFrame:
    """Deduplicate prompts by ``prompt_id``."""
    return raw_prompts.dropDuplicates(PROMPT_KEY)


def prompt_or_default() -> Column:
    """Return the prompt, or the default if it is null (unreadable). Blank prompts are preserved."""
    return F.coalesce("prompt", F.lit(DEFAULT_PROMPT))


def normalize_prompts(prompts: DataFrame) -> DataFrame:
    """Normalize each ``prompt`` to a single trimmed line and add a ``used_default`` flag."""
    return prompts.withColumns(
        {
            "prompt": trim(join_lines(prompt_or_default())),
            "used_default": F.col("prompt").isNull(),
        }
    )


def with_contexts(
    prompts: DataFrame, vocabulary: Vocabulary, window_size: int
) -> DataFrame:
    """Add ``n_words``, the initial ``context``, and its out-of-vocabulary count ``n_unknown``.

    The context is the prompt's last ``window_size`` ids, unpadded, or [0] if it has no words.
    """
    texts = prompts.withColumn("text", prompt_or_default())
    encoded = vocabulary.encode(texts, PROMPT_KEY, UNKNOWN)
    n_words = F.array_size("token_ids")
    last_ids = tail("token_ids", window_size)
    return encoded.withColumns(
        {
            "n_words": n_words,
            "context": F.when(n_words > 0, clamp_negative_ids(last_ids)).otherwise(
                F.array(F.lit(0))
            ),
            "n_unknown": count_occurrences(last_ids, UNKNOWN),
        }
    ).drop("token_ids")
