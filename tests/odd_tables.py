"""Small edge-case tables. All text, corrupted bytes and host names are synthetic test data."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_BIGINT = 2**63 - 1
BASE_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
METRICS_HEADER = (
    "Epoch,LearningRate,Loss,Accuracy,BatchesProcessed,PredictionsMade,EpochDuration,"
    "NumberOfPartitions,NumberOfLines,MemoryUsed"
)

TEXTS = [
    None,
    "",
    " \t ",
    "\x01\x1f",
    "For",
    "null",
    "\x00 bri \x02 thol \x1a",
    "bri\x1cthol bri\xa0thol bri\x85thol bri\N{LINE SEPARATOR}",
    "For\x0bbri\x0cneor.\rthish\nvail\t\tsol  kvu\n",
    "e\N{COMBINING ACUTE ACCENT} \xe9 \N{GRINNING FACE} \N{FULLWIDTH TILDE} \"quoted\", 'too'",
    "bri bri bri bri bri bri",
    "bri bri bri bri bri bri",
    "sol kvu rul zar,",
    " ".join(f"w{i % 41} ho" for i in range(300)),
]


def _offset_timestamp(**offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


CORPUS = [
    *[
        (7, 3 * n, text, "notes", _offset_timestamp(hours=5 * n))
        for n, text in enumerate(TEXTS)
    ],
    *[(7, 30, TEXTS[10], "notes", _offset_timestamp(hours=50))] * 5,
    *[(5, n, f"ho vail sol x{n % 3} kvu rul", "Notes", None) for n in range(40)],
    (
        -MAX_BIGINT,
        MAX_BIGINT,
        "first bri For thish vail sol",
        None,
        _offset_timestamp(hours=12, microseconds=-1),
    ),
    (
        MAX_BIGINT,
        0,
        "last first",
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc),
    ),
    (8, 0, None, "no words", None),
    (9, 0, "alone", "", BASE_TIMESTAMP),
]

FILES = [
    None,
    b"",
    b"\xef\xbb\xbf",
    b"\n",
    b"\r\n\n",
    b"\xef\xbb\xbf\xef\xbb\xbfFor bri\r\nthish vail\rsol kvu\n\nrul",
    b"caf\xe9 bri \xe2\x82 ho\xff\xfe\nsol\x0ckvu\xc2\x85rul\xe2\x80\xa8ho\r",
    b"For bri neor. thish vail sol kvu rul\n" * 30,
    b"For bri neor. thish vail sol kvu rul\n" * 30,
]

PROMPTS = [
    *[(n, text, None, None, BASE_TIMESTAMP) for n, text in enumerate(TEXTS)],
    *[(4, "For", None, None, BASE_TIMESTAMP)] * 3,
    *[
        (20 + n, "bri\r\nho \r\n", 3, temperature, BASE_TIMESTAMP)
        for n, temperature in enumerate([0, -1, nan, inf, 1e-320, 1e300])
    ],
    (-MAX_BIGINT, "sol kvu", 0, 1.0, BASE_TIMESTAMP),
    (MAX_BIGINT, "sol kvu", -4, 1.0, BASE_TIMESTAMP),
]

SEQUENCES = [
    None,
    [],
    [0],
    [2950],
    [-1, 2999, 3000, MAX_BIGINT, -MAX_BIGINT, 1, 2950],
    [1, 2, 3, 4],
    [1, 2, 3, 4, 5],
    [1, 2, 3, 4, 5],
    [i * 7 % 3100 for i in range(600)],
]

SCORES = [
    (None, 1.0, 0.5),
    ([], 1.0, 0.5),
    ([2.0], None, 0.0),
    ([0.7, 0.2, 0.1], None, 0.6),
    ([0.7, 0.2, 0.1], None, 1.5),
    ([1.0, 1.0, 1.0, 1.0], 1.0, 0.5),
    ([900.0, 899.0, -900.0], 0.05, 0.999),
    ([-900.0, -899.0], 2.0, 0.4),
    *[([1.0, bad_score], 1.0, 0.5) for bad_score in (nan, inf, -inf)],
    *[([1.0, 2.0], bad_temperature, 0.5) for bad_temperature in (0.0, -1.0, nan, inf)],
]

STEPS = [
    (1, 0, 0, 0, 1, 4, 1, nan, [1.0, 2.0], _offset_timestamp(seconds=0)),
    (1, 0, 0, 2, 1, 4, 2, 2.0, None, _offset_timestamp(seconds=9)),
    (1, 0, 0, 1, 1, 4, 3, 7.0, [3.0], _offset_timestamp(seconds=5)),
    *[(1, 0, 1, 0, 1, 1, 1, 1.0, [0.0, -0.0], _offset_timestamp(microseconds=1999))]
    * 4,
    (1, 0, 10, 0, 3, 4, 1, 5.0, [9.0], BASE_TIMESTAMP),
    (1, 0, 10, 1, 2, 4, 1, None, [-1.0, 0.0, 4.0], BASE_TIMESTAMP),
    (1, 1, 20, 0, 2, 4, 1, nan, [1.0, nan, -2.0], BASE_TIMESTAMP),
    (1, 1, 30, 0, 2, 4, 1, None, [3e38, 3e38], BASE_TIMESTAMP),
    (1, 7, 0, 1, 2, 4, 0, inf, [1.0, -inf], BASE_TIMESTAMP),
    (2, 0, 0, 0, 1, 0, 0, None, [], BASE_TIMESTAMP),
    (99, 0, 40, 0, 1, 2, 2, 0.5, [1e-45], BASE_TIMESTAMP),
]

SHARD_WEIGHTS = [
    *[(1, 1, 0, 0, 1, [1.0, 2.0, 3.0])] * 3,
    (1, 1, 1, 0, 3, [3.0, 6.0, nan]),
    (1, 1, 2, 0, 0, [nan, 1.0, 0.0]),
    (1, 1, 0, 1, 1, [0.1]),
    (1, 2, 5, 0, -2, [inf, 1.0, 0.5]),
    (2, 1, 3, 0, 7, [0.25, -0.5]),
    *[(3, 1, 37 * shard, 0, shard % 5, [shard / 8, -1.0]) for shard in range(150)],
]

MEMORY_LOG_LINE = "node-1.invalid:7077: Max Memory = 900, Remaining Memory = 100"
METRICS_FILES = [
    None,
    "",
    METRICS_HEADER,
    f"{METRICS_HEADER}\r\n1,0.005,0.5,75.0,100,1000,5000,4,1000,1GB\r2,0.0045,0.5,76.125,1,1,1,1,1,\n\n",
    "\n".join(
        [
            f"1,0.0000005,2.00005,2.675,007,1,1,1,999999999999999999,,{MEMORY_LOG_LINE}",
            "B: Max Memory = 5, Remaining Memory = 9",
            ": Max Memory = 5, Remaining Memory = 1",
            f"{MEMORY_LOG_LINE}\N{LINE SEPARATOR}",
            f"2,0,005,1,5,75,0,1,1,1,1,1,,{MEMORY_LOG_LINE}",
            "2,0.1,0.25,1.0,1,1,1,1,1,",
            '02,NaN,NaN,NaN,1,1,1,1,1, "half\\ GB\N{LINE SEPARATOR} ',
            "3,0.1,0.5,1.0,1,1,1,1,1234567890123456789,",
            "4,0.1,0.12344999999999999999,1.0,1,1,1,1,1",
            "5,0.1,0.5,1.0,1,1,1,1,\N{ARABIC-INDIC DIGIT ONE},",
            " ",
        ]
    ),
    "7,0.1,0.5000,9.995,1,1,1,1,1,#\n6,0.1,0.50,3.0,1,1,1,1,1,null",
    "1,0.1,NaN,1.0,1,1,1,1,1,",
]

ROWS_BY_TABLE = {
    "corpus_lines": CORPUS,
    "text_files": [
        (10 - n, f"dir/fil\xe9 {n}.txt", content) for n, content in enumerate(FILES)
    ],
    "prompts": PROMPTS,
    "token_sequences": [(4 - n, ids) for n, ids in enumerate(SEQUENCES)],
    "token_scores": [(n, *request) for n, request in enumerate(SCORES)],
    "train_runs": [
        (1, None, 16, 2, 0.005, 0.9, 3, 100, BASE_TIMESTAMP),
        (2, "test", 8, 1, 0.1, 0.5, 0, None, BASE_TIMESTAMP),
        (3, "local", 8, 1, 0.1, 0.5, 1, 5, BASE_TIMESTAMP),
        (4, "Local", 8, 1, 0.1, 0.5, -1, 5, BASE_TIMESTAMP),
    ],
    "train_steps": STEPS,
    "shard_weights": SHARD_WEIGHTS,
    "metrics_files": list(enumerate(METRICS_FILES)),
}


def write(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write Parquet tables using the schemas in ``template_dir``, and copy its saved models."""
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    for name in ("saved_vocab", "saved_models", "saved_weights"):
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)
