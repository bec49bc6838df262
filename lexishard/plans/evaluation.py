"""Jobs that evaluate the saved models on the corpus, which they were not trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.operators import evaluation, parameters, scoring
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.windows import count_samples, sliding_windows
from lexishard.plans import inputs
from lexishard.sources.tables import read_table


def _load_sample_counts(
    spark: SparkSession, data_dir: str, model: LanguageModel
) -> DataFrame:
    return count_samples(model.samples(inputs.corpus_lines(spark, data_dir)))


def predict_next_token(
    spark: SparkSession, data_dir: str, all_probabilities: bool = False
) -> DataFrame:
    """Predict the next token with the wide model for every four-word context that has a target."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    samples = model.gathered_samples(inputs.corpus_lines(spark, data_dir))
    scored = scoring.score_samples(samples, model.network)
    if all_probabilities:
        scored = scoring.with_probabilities(scored, model.network)
    return scored.drop("context", "loss")


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base model's accuracy, loss and macro-averaged precision, recall and F1."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    return evaluation.compute_overall_metrics(
        _load_sample_counts(spark, data_dir, model), model.network
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by target token and the base model's predicted token."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    confusion = evaluation.confusion_matrix(
        _load_sample_counts(spark, data_dir, model), model.network
    )
    confusion = model.vocabulary.with_words(confusion, "target", "target_word")
    confusion = model.vocabulary.with_words(confusion, "prediction", "predicted_word")
    return confusion.select(
        "target", "prediction", "target_word", "predicted_word", "samples"
    )


def token_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base model's precision, recall and F1 for each token."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    confusion = evaluation.confusion_matrix(
        _load_sample_counts(spark, data_dir, model), model.network
    )
    token_metrics = evaluation.compute_token_metrics(confusion)
    metric_cols = token_metrics.drop("token_id", "summed_loss").columns
    return model.vocabulary.with_words(token_metrics, "token_id").select(
        "token_id", "word", *metric_cols
    )


def evaluate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base model's accuracy, loss and perplexity per file, even with no samples."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    return evaluation.compute_file_metrics(
        read_table(spark, data_dir, "corpus_lines"), model
    )


def batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base model's loss and correct predictions for each file's batches of 16."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    raw_lines = read_table(spark, data_dir, "corpus_lines")
    return evaluation.compute_batch_metrics(raw_lines, model, batch_size=16)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the base and wide models per folder, on targets with enough context for both."""
    wide_model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    base_network = inputs.load_saved_network(spark, data_dir, inputs.BASE)
    samples = wide_model.gathered_samples(
        inputs.corpus_lines(spark, data_dir, "folder")
    )
    return evaluation.compare_networks(
        samples,
        {inputs.BASE: base_network, inputs.WIDE: wide_model.network},
        by="folder",
    )


def estimate_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wide model's loss and accuracy from 50,000 uniformly chosen samples."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    raw_lines = read_table(spark, data_dir, "corpus_lines")
    return evaluation.estimate_metrics(raw_lines, model, size=50_000)


def frequency_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit frequency-based baselines on the corpus and evaluate them on the text files."""
    vocabulary = inputs.load_saved_vocabulary(spark, data_dir)
    train_counts, test_counts = (
        count_samples(sliding_windows(vocabulary.encode(lines), window_size=1))
        for lines in (
            inputs.corpus_lines(spark, data_dir),
            inputs.file_lines(spark, data_dir),
        )
    )
    return evaluation.frequency_baselines(train_counts, test_counts)


def model_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact gradient of the base model's mean loss on the corpus, per weight row."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    return parameters.mean_loss_gradient(
        _load_sample_counts(spark, data_dir, model), model.network
    )
