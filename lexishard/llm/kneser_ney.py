"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a table.

Every word and n-gram in the training text is counted, keyed by a 64-bit rolling hash of its tokens.
Unigrams back off to a base probability that depends only on word shape; this is the only source of
probability for out-of-vocabulary words.

In the model, P(w | h) = a(h w) + g(h) P(w | h'), where h' is h without its first token. Both terms
are derived from a few counts of h and of h w, which :mod:`lexishard.llm.gram_counts` stores in
buckets. A block of texts is scored by looking up its distinct n-grams in those buckets.

Large inputs are counted and scored in multiple passes, each of which frees its shuffle files.
The ``TURN`` constants control these passes, and ``turn`` is the pass index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexishard.llm import flat, gram_counts
from lexishard.llm.frames import stage, stage_partitioned, task_count_for_size
from lexishard.llm.gram_counts import N_STATISTICS
from lexishard.llm.word_classes import END, N_WORD_SHAPES, START, word_tokens

ORDER = 3
MAX_LOCAL_GRAMS = 1 << 20

# Bytes of input text per typical word, per model bucket, and per pass.
WORD_BYTES = 6
BUCKET_BYTES = 4 << 20
TURN_BYTES = 48 << 20

BUCKETS_PER_TASK = 5

# Every pass rescans the input, so the number of passes is capped.
MAX_COUNTING_TURNS = 4
MAX_SCORING_TURNS = 10

# A counting pass's shuffle files share disk with the counts so far, and about a quarter of what it
# writes is retained. Scaling each successive pass by this factor keeps peak disk usage constant.
TURN_DECAY = 0.75
TURN_LOTS = 1 << 10

# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Log-probabilities are quantised to multiples of this many nats, so sums are order-independent.
WEIGHT_UNIT = 2.0**-28

# A shape's base probability is spread over this many possible words for each word seen, so that an
# unseen word stays far less likely than the rarest seen one, however large the vocabulary grows.
POSSIBLE_PER_SEEN = 1000


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``table`` holds counts in ``n_buckets`` buckets across ``tasks`` partitions.

    ``base`` holds the per-word base probability for each shape. ``amounts`` holds the discounts
    for counts 0 to 3 at each order. ``root`` holds the counts of the empty context.
    """

    table: DataFrame
    n_buckets: int
    tasks: int
    base: np.ndarray
    amounts: np.ndarray
    root: np.ndarray


def train(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train a model on the ``text`` column. If it has no words, all tokens are equally likely.

    Words and n-grams stay distributed; only shape counts and counts of counts reach the driver.
    """
    if not 0 < order < 64:
        raise ValueError("order must be from 1 to 63")
    total_bytes = _total_text_bytes(texts)
    n_buckets = task_count_for_size(texts.sparkSession, total_bytes, BUCKET_BYTES)
    n_partitions = task_count_for_size(texts.sparkSession, n_buckets, BUCKETS_PER_TASK)
    n_passes = min(math.ceil(total_bytes / TURN_BYTES), MAX_COUNTING_TURNS)
    texts = texts.select("text").coalesce(n_partitions)

    def group_by_bucket(partial_counts: DataFrame) -> GroupedData:
        return partial_counts.repartition(n_partitions, "bucket").groupBy("bucket")

    def run_counting_pass(turn: int) -> DataFrame:
        # Lower orders use continuation counts: the number of distinct tokens preceding the n-gram.
        levels = [
            group_by_bucket(
                _count_highest_order_ngrams(texts, order, n_buckets, turn, n_passes)
            )
        ]
        for _ in range(1, order):
            levels.append(
                group_by_bucket(
                    gram_counts.derive_lower_order_counts(levels[-1], n_buckets)
                )
            )
        merged = [
            gram_counts.merge(level, keep_tokens=level is levels[-1])
            for level in levels
        ]
        return stage_partitioned(reduce(DataFrame.union, merged))

    # Only unigram counts are split across passes, so only they need a final merge.
    counts = reduce(DataFrame.union, map(run_counting_pass, range(n_passes)))
    is_unigram = F.col("length") == 1
    unigrams = stage_partitioned(
        gram_counts.merge(group_by_bucket(counts.where(is_unigram)))
    )
    table = counts.where(~is_unigram).union(unigrams)
    lookup_table = table.select("bucket", "grams", "counts")
    return KneserNeyModel(
        lookup_table, n_buckets, n_partitions, *_estimate_parameters(table, order)
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def score(
    df: DataFrame, model: KneserNeyModel, max_local_grams: int = MAX_LOCAL_GRAMS
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``perplexity``, which is null for a text without words.

    Rows are hash-partitioned on all columns into blocks of about ``max_local_grams`` n-grams, and a
    task holds one block at a time. Results are materialised and do not depend on the block size.
    """
    df, total_bytes = df.drop("n_words", "perplexity"), _total_text_bytes(df)
    n_passes = min(math.ceil(total_bytes / TURN_BYTES), MAX_SCORING_TURNS)
    ngrams_per_pass = len(model.amounts) * total_bytes // (WORD_BYTES * n_passes)
    n_blocks = task_count_for_size(df.sparkSession, ngrams_per_pass, max_local_grams)
    # Replicate a model that is small relative to the corpus, so no bucket gets too many lookups.
    n_replicas = math.ceil(total_bytes / (n_passes * model.n_buckets * BUCKET_BYTES))
    slot = F.pmod(F.xxhash64(F.struct("*")), F.lit(n_passes * n_blocks))
    columns = [
        F.struct("*").withField("text", F.lit(0)).alias("row"),
        F.floor(slot / n_passes).cast("int").alias("block"),
        _tokens("text").alias("tokens"),
    ]
    pass_dfs = (
        df.where(slot % n_passes == turn).select(columns) for turn in range(n_passes)
    )
    scored = reduce(
        DataFrame.union,
        (stage(_score_rows(pass_df, model, n_replicas)) for pass_df in pass_dfs),
    )
    n_words = F.col("n_words")
    perplexity = F.when(
        n_words > 0, F.exp(F.col("weight") * -WEIGHT_UNIT / (n_words + 1))
    )
    return scored.select("row.*", n_words, perplexity.alias("perplexity")).drop("text")


def _total_text_bytes(df: DataFrame) -> int:
    """Return the total text size in bytes, including one end marker per row; at least 1."""
    return (
        df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + WORD_BYTES)).first()[0] or 1
    )


def _tokens(text: str) -> Column:
    """Tokenize the named text column into a binary column with eight bytes per token."""

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens, offsets in map(word_tokens, flat.iter_text_blocks(batches)):
            yield flat.pack(tokens.view(np.uint8), 8 * offsets).cast(pa.binary())

    return tokenize(text)


def _extract_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add start and end markers; return the n-gram ending at each position and the new offsets."""
    markers = np.tile([START, END], len(offsets) - 1)
    ngrams = np.empty((order, len(tokens) + len(markers)), np.int64)
    ngrams[-1] = np.insert(tokens, np.repeat(offsets, 2)[1:-1], markers)
    offsets = offsets + 2 * np.arange(len(offsets))
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, offsets[:-1]] = START
    return ngrams, offsets


def _assign_slots_to_passes(n_passes: int) -> np.ndarray:
    """Return the counting pass index for each of the equal-sized token hash slots."""
    cumulative_shares = np.cumsum(TURN_DECAY ** np.arange(n_passes))
    return cumulative_shares.searchsorted(
        (np.arange(TURN_LOTS) + 0.5) * cumulative_shares[-1] / TURN_LOTS
    )


def _count_highest_order_ngrams(
    texts: DataFrame, order: int, n_buckets: int, turn: int, n_passes: int
) -> DataFrame:
    """Count one pass's n-grams, selected by penultimate token so equal suffixes share a pass."""
    slot_mask = _assign_slots_to_passes(n_passes) == turn

    def count_buffered_ngrams(buffer: list[np.ndarray]) -> pa.RecordBatch:
        ngrams = np.hstack(buffer)
        return gram_counts.bucket_ngram_counts(
            ngrams, np.ones((1, ngrams.shape[1])), n_buckets
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in flat.iter_row_blocks(batches, "text"):
            tokens, offsets = word_tokens(block["text"])
            ngrams, offsets = _extract_ngrams(tokens, np.unique(offsets), order)
            in_pass = slot_mask.take(
                ngrams[max(order - 2, 0)] // N_WORD_SHAPES % TURN_LOTS
            )
            in_pass[offsets[:-1]] = False
            buffer.append(ngrams.compress(in_pass, axis=1))
            if sum(chunk.shape[1] for chunk in buffer) >= MAX_LOCAL_GRAMS // 2:
                yield count_buffered_ngrams(buffer)
                buffer = []
        if buffer:
            yield count_buffered_ngrams(buffer)

    return texts.mapInArrow(count_partition, gram_counts.PARTIAL_COUNTS_SCHEMA)


def _estimate_parameters(table: DataFrame, order: int) -> tuple[np.ndarray, ...]:
    """Compute base probabilities, discounts and empty-context counts from per-bucket statistics."""
    stats = np.zeros((order, N_STATISTICS + N_WORD_SHAPES), np.int64)
    bucket_stats = table.select(
        "length", F.posexplode("tallies").alias("place", "tally")
    )
    for length, stat_index, total in (
        bucket_stats.groupBy("length", "place").sum("tally").collect()
    ):
        stats[length - 1, stat_index] = total
    shape_counts = stats[0, N_STATISTICS:] + 1.0
    base_probs = (
        shape_counts / shape_counts.sum() / (POSSIBLE_PER_SEEN * shape_counts.sum())
    )
    discount_table = np.array(
        [(0, *discounts(*counts)) for counts in stats[:, 1:5].tolist()]
    )
    return (
        base_probs,
        discount_table,
        np.append(stats[0, :3], stats[0, 3:N_STATISTICS].sum()),
    )


def _score_rows(df: DataFrame, model: KneserNeyModel, n_replicas: int) -> DataFrame:
    """Return each ``row`` with ``n_words`` and the log-probability ``weight`` of its ``tokens``."""
    scorer = _BlockScorer(model.n_buckets, model.base, model.amounts, model.root)
    n_partitions = model.tasks * n_replicas
    table = model.table
    blocks = df.repartition(n_partitions, "block")
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: scorer.ask(block), gram_counts.LOOKUP_REQUEST_SCHEMA
    )
    if n_replicas > 1:
        first_replica = F.col("bucket") * n_replicas
        requests = requests.withColumn(
            "bucket", first_replica + F.col("block") % n_replicas
        )
        table = table.withColumn(
            "bucket",
            F.explode(F.sequence(first_replica, first_replica + n_replicas - 1)),
        )
        table = table.repartition(n_partitions, "bucket")
    requests = requests.repartition(n_partitions, "bucket")
    responses = gram_counts.lookup_counts(
        requests.groupBy("bucket"), table.groupBy("bucket"), model.n_buckets
    )
    schema = StructType(
        [df.schema["row"], *StructType.fromDDL("n_words bigint, weight bigint")]
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        blocks.groupBy("block")
        .cogroup(responses.repartition(n_partitions, "block").groupBy("block"))
        .applyInArrow(
            lambda block, counts: scorer.weigh(block, counts).cast(arrow_schema), schema
        )
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Builds count lookup requests for a block of texts and scores it from the responses."""

    n_buckets: int
    base: np.ndarray
    amounts: np.ndarray
    root: np.ndarray

    def ask(self, block: pa.Table) -> pa.Table:
        """Build lookup requests for the distinct n-grams of all orders, one row per bucket."""
        keys, _, _ = self._read(block)
        return gram_counts.build_lookup_requests(
            block["block"][0].as_py(), keys, self.n_buckets
        )

    def weigh(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each text's log-probability, in multiples of ``WEIGHT_UNIT``."""
        keys, shapes, offsets = self._read(block)
        first_indices, key_ids = gram_counts.distinct(keys)
        key_ids = key_ids.reshape(len(self.amounts), -1)
        counts = gram_counts.counts_from_responses(
            keys[first_indices], responses, self.n_buckets
        )
        log_probs = _weights(self.base)[shapes]
        log_probs[offsets[:-1]] = 0
        positions = np.delete(np.arange(len(shapes)), offsets[:-1])
        lower_prob = self.base[shapes[positions]]
        context_counts = self.root
        for level, level_discounts in enumerate(self.amounts if self.root[0] else ()):
            if level:
                # The context is the lower-order n-gram at the previous position. If it is unseen,
                # so are all longer contexts, and the token keeps its lower-order probability.
                context_ids = key_ids[level - 1].take(positions - 1)
                seen = np.flatnonzero(counts[1].take(context_ids))
                positions = positions[seen]
                lower_prob = lower_prob[seen]
                context_counts = counts[1:].take(context_ids[seen], axis=1)
            total, *counts_of_counts = context_counts
            count = counts[0].take(key_ids[level].take(positions)).astype(np.int64)
            backoff = (
                sum(
                    discount * n
                    for discount, n in zip(level_discounts[1:], counts_of_counts)
                )
                / total
            )
            discounted_prob = (count - level_discounts.take(count, mode="clip")) / total
            backoff_prob = backoff * lower_prob
            log_probs[positions] += _weights(backoff) + _weights(
                1 + discounted_prob / backoff_prob
            )
            lower_prob = discounted_prob + backoff_prob
        columns = [
            block["row"],
            np.diff(offsets) - 2,
            np.add.reduceat(log_probs, offsets[:-1]),
        ]
        return pa.table(columns, ["row", "n_words", "weight"])

    def _read(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return per-position n-gram keys (lowest order first), word shapes, and text offsets."""
        token_bytes, offsets = flat.unpack(block["tokens"])
        ngrams, offsets = _extract_ngrams(
            token_bytes.view(np.int64), offsets // 8, len(self.amounts)
        )
        keys = [
            gram_counts.hash_ngrams(ngrams[start:])
            for start in reversed(range(len(ngrams)))
        ]
        return np.concatenate(keys), ngrams[-1] % N_WORD_SHAPES, offsets


def _weights(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) / WEIGHT_UNIT).astype(np.int64)
