"""Loading staged appointment CSV files into the fact table, each file all or nothing.

A load binds and validates every line of every staged file and writes that result once to a
staging folder; the file report and the accepted rows are both read from it. Only then are the
rows of files whose lines are all valid appended to the fact table, in one write whose job commit
publishes all files at once, so a failed load leaves the fact table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FACT_COLUMNS, LINES_SCHEMA
from starmart.sources import staged_csv
from starmart.sources.text_files import numbered_lines

BINDINGS = {"position": staged_csv.bind_by_position, "name": staged_csv.bind_by_name}


@dataclass
class LoadResult:
    loaded: DataFrame  # file_name, line_no and the fact columns of every appended row
    report: DataFrame  # file_name, n_lines, n_invalid, status


def load_staged_csv(
    spark: SparkSession,
    lines: DataFrame,
    fact_path: str,
    work_dir: str,
    binding: str = "name",
) -> LoadResult:
    """Validate all staged lines, then append the rows of fully valid files to ``fact_path``."""
    stage_path = f"{work_dir}/validated"
    BINDINGS[binding](lines).drop("line").write.mode("errorifexists").parquet(stage_path)
    bound = spark.read.parquet(stage_path)
    report = staged_csv.file_report(lines, bound)
    report.write.mode("errorifexists").parquet(f"{work_dir}/report")
    loaded = staged_csv.accepted_rows(bound)
    loaded.select(*FACT_COLUMNS).write.mode("append").parquet(fact_path)
    return LoadResult(loaded=loaded, report=spark.read.parquet(f"{work_dir}/report"))


def write_line_rejects(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write every invalid data line (by-name rules) with its reason to a quarantine folder."""
    staged_csv.line_rejects(staged_csv.bind_by_name(lines)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def convert_to_parquet(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Every valid line of files with a complete header, typed, as a Parquet dataset."""
    staged_csv.valid_rows(staged_csv.bind_by_name(lines)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def loaded_per_file(report: DataFrame) -> DataFrame:
    """Rows appended per loaded file."""
    return report.where(F.col("status") == "loaded").select("file_name", F.col("n_lines").alias("rows_loaded"))


def load_csv_files(
    spark: SparkSession,
    path: str,
    fact_path: str,
    work_dir: str,
    binding: str = "name",
) -> LoadResult:
    """``load_staged_csv`` over CSV files under ``path``.

    Their numbered lines are stored once; headers, data and report are read from there.
    """
    numbered_lines(spark, path).write.mode("errorifexists").parquet(f"{work_dir}/lines")
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{work_dir}/lines")
    return load_staged_csv(spark, lines, fact_path, work_dir, binding)
