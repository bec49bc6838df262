"""Jobs that clean and report on the metrics files of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.operators import run_reports
from lexishard.plans import inputs
from lexishard.sources import metrics_csv
from lexishard.sources.tables import read_table

METRICS_LINES_SQL = r"""metrics_lines AS (
    SELECT run_id, (generate_subscripts(parts, 1) - 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT run_id, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM metrics_files)
),
fields AS (
    SELECT *, if(regexp_matches(line, '^\d{1,18}(,(NaN|\d+\.\d+)){3}(,\d{1,18}){5},'),
                 string_split(line, ','), NULL) AS f
    FROM metrics_lines
),
final_epochs AS (
    SELECT run_id, f[1]::BIGINT AS epoch, f FROM fields WHERE f IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, f[1]::BIGINT ORDER BY line_no DESC) = 1
)"""

MEMORY_NOTE_SQL = r"([^,]+): Max Memory = (\d{1,18}), Remaining Memory = (\d{1,18})$"


def read_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the malformed metrics files into a typed table and quarantine corrupt records."""
    parsed = metrics_csv.parse(read_table(spark, data_dir, "metrics_files"))
    with inputs.get_output_versions(spark, output).publish() as folder:
        metrics_csv.write_parsed(parsed, folder)
    return metrics_csv.read_parsed(spark, folder).drop("raw_text")


READ_METRICS_SQL = f"""
WITH {METRICS_LINES_SQL}
SELECT run_id, line_no, if(f IS NULL, 'bad', 'ok') AS status, f[1]::BIGINT AS epoch,
       f[2]::DOUBLE AS learning_rate, f[3]::DOUBLE AS loss, f[4]::DOUBLE AS accuracy_pct,
       f[5]::BIGINT AS batches, f[6]::BIGINT AS predictions, f[7]::BIGINT AS duration_ms,
       f[8]::BIGINT AS num_partitions, f[9]::BIGINT AS num_lines, nullif(f[10], '') AS memory_used
FROM fields
WHERE line <> '' AND NOT starts_with(line, 'Epoch,')
      AND NOT regexp_matches(line, '^{MEMORY_NOTE_SQL}')
"""


def write_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder_per_run: bool = False,
) -> DataFrame:
    """Rewrite each run's epoch metrics as valid CSV in standard formats, and read them back."""
    epochs = metrics_csv.final_epochs(read_table(spark, data_dir, "metrics_files"))
    with inputs.get_output_versions(spark, output).publish() as folder:
        metrics_csv.write_runs(epochs, folder, folder_per_run)
    return metrics_csv.read_runs(spark, folder).select(
        "run_id",
        F.col("epoch").cast("bigint"),
        F.array_join(F.array(*metrics_csv.FIELD_NAMES), ",", "").alias("csv_line"),
    )


WRITE_METRICS_SQL = f"""
WITH {METRICS_LINES_SQL}
SELECT run_id, epoch,
       concat_ws(',', epoch,
                 coalesce(try_cast(f[2] AS DECIMAL(38, 6))::VARCHAR, 'NaN'),
                 coalesce(try_cast(f[3] AS DECIMAL(38, 4))::VARCHAR, 'NaN'),
                 coalesce(try_cast(f[4] AS DECIMAL(38, 2))::VARCHAR, 'NaN'),
                 f[5]::BIGINT, f[6]::BIGINT, f[7]::BIGINT, f[8]::BIGINT, f[9]::BIGINT,
                 f[10]) AS csv_line
FROM final_epochs
"""


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each profile by the best loss in their metrics files."""
    epochs = metrics_csv.final_epochs(read_table(spark, data_dir, "metrics_files"))
    runs = read_table(spark, data_dir, "train_runs")
    return run_reports.rank_runs(metrics_csv.typed(epochs), runs)


RANK_RUNS_SQL = f"""
WITH {METRICS_LINES_SQL},
best AS (
    SELECT DISTINCT ON (run_id) run_id, coalesce(profile, 'local') AS profile, epoch AS best_epoch,
           f[3]::DOUBLE AS best_loss, f[4]::DOUBLE AS accuracy_pct
    FROM final_epochs LEFT JOIN train_runs USING (run_id)
    WHERE f[3] <> 'NaN' ORDER BY best_loss, best_epoch
)
SELECT *, rank() OVER (PARTITION BY profile ORDER BY best_loss) AS rank FROM best
"""


def memory_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize memory usage per run and executor from the entries in the metrics files."""
    memory_entries = metrics_csv.memory_notes(
        read_table(spark, data_dir, "metrics_files")
    )
    return run_reports.summarize_memory_usage(memory_entries)


MEMORY_USAGE_REPORT_SQL = f"""
WITH {METRICS_LINES_SQL},
matches AS (
    SELECT run_id, regexp_extract(line, '{MEMORY_NOTE_SQL}', ['executor', 'size', 'free']) AS note
    FROM metrics_lines WHERE regexp_matches(line, '{MEMORY_NOTE_SQL}')
)
SELECT run_id, note.executor AS executor, count(*) AS notes, max(note.size::BIGINT) AS max_memory,
       max(note.size::BIGINT - note.free::BIGINT) AS peak_used,
       avg(note.size::BIGINT - note.free::BIGINT) AS mean_used
FROM matches GROUP BY ALL
"""
