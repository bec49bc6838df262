"""Command-line interface. Configure the master and cluster resources through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard import application
from lexishard.operators.generation import DEFAULT_LENGTH, DEFAULT_TEMPERATURE
from lexishard.plans import all_jobs
from lexishard.settings import DEFAULT_PROFILE, PROFILES
from lexishard.sources.models import load_model
from lexishard.sources.text_files import read_lines, read_prompt_files

# Profile settings that can be overridden on the command line, mapped to their types.
SETTING_OVERRIDES = {
    "vocab_size": int,
    "embedding_size": int,
    "window_size": int,
    "batch_size": int,
    "shards": int,
    "epochs": int,
    "learning_rate": float,
    "decay_rate": float,
    "keep_prob": float,
    "seed": int,
}

# Options accepted by some of the named jobs, mapped to (type, help text).
JOB_OPTIONS = {
    "output": (str, "the folder for what the job stores"),
    "bytes_per_trigger": (int, "the size of a micro-batch"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lexishard").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"lexishard {options.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    options.action(spark, options).show(truncate=100)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    overrides = {
        name: value
        for name in SETTING_OVERRIDES
        if (value := getattr(options, name)) is not None
    }
    lines = read_lines(spark, options.corpus)
    if lines.isEmpty():
        raise SystemExit(f"there are no lines to train on in {options.corpus}")
    return application.train_and_generate_text(
        lines,
        _load_prompts(spark, options),
        replace(
            PROFILES[options.profile],
            learned_attention=options.learned_attention,
            **overrides,
        ),
        options.output,
        options.run_name,
        options.single_file,
        options.temper_probabilities,
    )


def _run_generate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return application.generate_completions(
        _load_prompts(spark, options),
        load_model(spark, options.model),
        f"{options.output}/texts",
        options.seed,
        options.single_file,
        options.temper_probabilities,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        name: value for name in JOB_OPTIONS if (value := getattr(options, name, None))
    }
    result = options.job(spark, options.data_dir, **job_kwargs)
    if not options.save_result:
        return result
    result.write.parquet(options.save_result)
    return spark.read.parquet(options.save_result)


def _load_prompts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    generation_params = {
        "n_tokens": F.lit(options.length),
        "temperature": F.lit(options.temperature),
    }
    return read_prompt_files(spark, options.prompts).withColumns(generation_params)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexishard", description="Next-word models on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--prompts", required=True, help="a file or folder; 'Hello' if missing"
    )
    common.add_argument("--output", required=True, help="the folder for all results")
    common.add_argument(
        "--length", type=int, default=DEFAULT_LENGTH, help="tokens per prompt"
    )
    common.add_argument("--temperature", type=float, default=DEFAULT_TEMPERATURE)
    common.add_argument(
        "--single-file", action="store_true", help="write all texts to one file"
    )
    common.add_argument(
        "--temper-probabilities",
        action="store_true",
        help="apply the temperature to probabilities instead of scores",
    )

    train = commands.add_parser(
        "train", parents=[common], help="train a model and continue prompts"
    )
    train.add_argument(
        "--corpus", required=True, help="a text file or a folder of them"
    )
    train.add_argument("--profile", choices=PROFILES, default=DEFAULT_PROFILE)
    train.add_argument(
        "--run-name", help="continue the run of this name if there is one"
    )
    train.add_argument(
        "--learned-attention",
        action="store_true",
        help="also train query, key and value matrices",
    )
    for name, arg_type in SETTING_OVERRIDES.items():
        train.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help="overrides the profile"
        )
    train.set_defaults(action=_train)

    generate = commands.add_parser(
        "generate", parents=[common], help="continue prompts"
    )
    generate.add_argument("--model", required=True, help="the folder of a stored model")
    generate.add_argument("--seed", type=int, default=42)
    generate.set_defaults(action=_run_generate)

    run = commands.add_parser("run", help="run a named job on a folder of tables")
    job_subparsers = run.add_subparsers(metavar="job", required=True)
    for name, job in all_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = job_subparsers.add_parser(
            name, help=summary, description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--save-result", help="a new folder for the result, as Parquet"
        )
        for option, (arg_type, help_text) in JOB_OPTIONS.items():
            if option in job.__annotations__:
                job_parser.add_argument(
                    f"--{option.replace('_', '-')}", type=arg_type, help=help_text
                )
        job_parser.set_defaults(action=_run, job=job)
    return parser
