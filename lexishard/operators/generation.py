"""Text generation from prompts.

All decoding steps for a block of prompts run inside one task, so the query plan does not grow with
the output length. There is no stop token, and the generated text does not include the prompt.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import spread
from lexishard.functions.arrays import index_range, is_finite, total
from lexishard.functions.draws import uniform
from lexishard.functions.text import collapse_whitespace
from lexishard.model import blocks, decoding, inference
from lexishard.model.network import Network
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.prompts import PROMPT_KEY, with_contexts
from lexishard.operators.scoring import apply_network, predict_top_k_tokens
from lexishard.operators.summaries import summary_rows, weighted_mean

DEFAULT_LENGTH = 50
DEFAULT_TEMPERATURE = 0.7


def _column_or_default(requests: DataFrame, column: str, default: float) -> Column:
    return (
        F.coalesce(column, F.lit(default))
        if column in requests.columns
        else F.lit(default)
    )


def _length(requests: DataFrame) -> Column:
    return F.greatest(
        _column_or_default(requests, "n_tokens", DEFAULT_LENGTH), F.lit(0)
    )


def _valid_temperature(requests: DataFrame) -> Column:
    temperature = _column_or_default(requests, "temperature", DEFAULT_TEMPERATURE)
    return F.when((temperature > 0) & is_finite(temperature), temperature)


def with_decoded_text(
    sequences: DataFrame, vocabulary: Vocabulary, key: Sequence[str]
) -> DataFrame:
    """Add the decoded ``text``, collapsing the whitespace left by ids that map to no word."""
    return vocabulary.decode(sequences, key).withColumn(
        "text", collapse_whitespace("text")
    )


def generate(
    prompts: DataFrame,
    model: LanguageModel,
    seed: int = 42,
    temper_probabilities: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate text for each prompt by sampling from ``softmax(scores / temperature)``.

    The columns ``n_tokens`` and ``temperature`` are optional. A request whose temperature is not
    positive and finite gets ``status`` 'rejected' and null results. Random draws depend only on
    the seed, the prompt id and the step, and are returned so that the output can be reproduced.

    ``temper_probabilities`` applies the temperature to the probabilities instead of the logits.
    Probabilities differ by at most 1, so sampling becomes nearly uniform. ``keep`` lists columns
    to pass through.
    """

    def compute(
        network: Network, contexts: np.ndarray, block: pa.RecordBatch
    ) -> Sequence:
        steps = block["n_generated"].fill_null(0).to_numpy()
        temperatures = np.asarray(block["temperature"])
        draws = block["draws"].flatten().to_numpy()
        ids = decoding.decode_with_sampling(
            network, contexts, steps, temperatures, draws, temper_probabilities
        )
        return [blocks.to_list_array(ids, steps)]

    temperature = _valid_temperature(prompts)
    requests = with_contexts(
        spread(prompts), model.vocabulary, model.window_size
    ).select(
        "prompt_id",
        *keep,
        "context",
        temperature.alias("temperature"),
        F.when(temperature.isNotNull(), _length(prompts)).alias("n_generated"),
    )
    draws = F.transform(
        index_range(F.col("n_generated")),
        lambda step: uniform("generate", seed, "prompt_id", step),
    )
    requests = requests.withColumn("draws", draws)
    completions = apply_network(
        requests, model.network, compute, "token_ids array<bigint>"
    )
    is_valid = F.col("temperature").isNotNull()
    result_cols = ["context", "n_generated", "draws", "token_ids", "text"]
    return with_decoded_text(completions, model.vocabulary, PROMPT_KEY).select(
        "prompt_id",
        *keep,
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in result_cols],
    )


def with_start_id(completions: DataFrame) -> DataFrame:
    """Replace ``context`` with its only id, ``start_id``, for a model with a window size of 1."""
    completions = completions.withColumn("context", F.element_at("context", -1))
    return completions.withColumnRenamed("context", "start_id")


def generate_greedy(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Generate text for each prompt by greedy decoding, and sum the token log probabilities."""

    def compute(
        network: Network, contexts: np.ndarray, block: pa.RecordBatch
    ) -> Sequence:
        steps = block["steps"].to_numpy()
        return [
            blocks.to_list_array(arr, steps)
            for arr in decoding.decode_greedy(network, contexts, steps)
        ]

    requests = with_contexts(spread(prompts), model.vocabulary, model.window_size)
    requests = requests.select("prompt_id", "context", _length(prompts).alias("steps"))
    output_ddl = "token_ids array<bigint>, log_probabilities array<double>"
    completions = apply_network(requests, model.network, compute, output_ddl)
    return with_decoded_text(completions, model.vocabulary, PROMPT_KEY).select(
        "prompt_id",
        "token_ids",
        "text",
        total("log_probabilities").alias("log_probability"),
    )


def predict_top_words(prompts: DataFrame, model: LanguageModel, k: int) -> DataFrame:
    """Return the top ``k`` next words per prompt, with probabilities normalized over all ids."""
    contexts = with_contexts(spread(prompts), model.vocabulary, model.window_size)
    top_tokens = predict_top_k_tokens(
        contexts.select("prompt_id", "context"), model.network, k
    )
    top_words = model.vocabulary.with_words(top_tokens, "token_id")
    return top_words.select("prompt_id", "rank", "token_id", "word", "probability")


def temperature_sweep(
    prompts: DataFrame, model: LanguageModel, temperatures: Sequence[float]
) -> DataFrame:
    """Compute next-token diversity metrics for each temperature, averaged over the prompts."""
    vocab_size = model.network.architecture.vocab_size
    mapped_ids = model.vocabulary.table.select("token_id").filter(
        F.col("token_id") < vocab_size
    )
    unmapped_ids = np.setdiff1d(np.arange(vocab_size), mapped_ids.toArrow()["token_id"])
    metric_cols = ["mean_entropy", "mean_top_probability", "mean_wordless"]

    def compute(network: Network, contexts: np.ndarray, _: pa.RecordBatch) -> Sequence:
        metrics = inference.compute_diversity_metrics(
            network, contexts, temperatures, unmapped_ids
        )
        return [blocks.to_list_array(metric) for metric in metrics]

    def build_summary(index: int, temperature: float) -> dict[str, Column]:
        means = {
            name: weighted_mean(F.col(name)[index], "count") for name in metric_cols
        }
        return {"temperature": F.lit(temperature), **means}

    prompt_contexts = with_contexts(prompts, model.vocabulary, model.window_size)
    context_counts = prompt_contexts.groupBy("context").count()
    output_ddl = ", ".join(f"{name} array<double>" for name in metric_cols)
    context_metrics = apply_network(
        spread(context_counts), model.network, compute, output_ddl
    )
    return summary_rows(
        context_metrics, [build_summary(*item) for item in enumerate(temperatures)]
    )


def sample_with_temperature(requests: DataFrame) -> DataFrame:
    """Add a ``token_id`` sampled from each row's ``scores``, and its ``probability``.

    Uses inverse CDF sampling: selects the first id at which the cumulative sum of
    ``softmax(scores / temperature)`` reaches ``draw``, or 0 if none does. Both columns are null if
    the scores or the temperature are invalid.
    """

    @F.arrow_udf("token_id bigint, probability double")
    def sample_token(
        scores: pa.Array, temperatures: pa.Array, draws: pa.Array
    ) -> pa.Array:
        ids = np.zeros(len(scores), np.int64)
        probs = np.full(len(scores), np.nan)
        temperatures = np.asarray(temperatures)
        draws = np.asarray(draws)
        for rows, matrix in blocks.matrices_by_length(scores):
            finite = np.isfinite(matrix).all(axis=1)
            rows = rows[finite]
            matrix = matrix[finite].astype(np.float64)
            ids[rows], probs[rows] = decoding.sample_inverse_cdf(
                matrix, temperatures[rows], draws[rows]
            )
        null_mask = pa.array(np.isnan(probs))
        return pa.StructArray.from_arrays(
            [ids, probs], ["token_id", "probability"], mask=null_mask
        )

    sampled = requests.withColumn(
        "picked", sample_token("scores", _valid_temperature(requests), "draw")
    )
    return sampled.select(*requests.columns, "picked.*")
