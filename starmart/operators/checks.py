"""Data checks: each returns the offending rows; a check passes when it returns none.

- not_null: one row per NULL in the column.
- unique: one row per non-NULL value found in more than one row, with its count.
- accepted_values: one row per non-NULL value outside the allowed list, with its count.

The grouped checks aggregate map-side before shuffling, so a value held by a third of all rows costs
one partial count per task, not a third of the table in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _leaf(column: str | Column) -> str:
    return column.split(".")[-1] if isinstance(column, str) else "value"


def not_null(df: DataFrame, column: str | Column) -> DataFrame:
    """Rows whose column is NULL, holding just that column."""
    c = _col(column)
    return df.where(c.isNull()).select(c.alias(_leaf(column)))


def unique(df: DataFrame, column: str | Column) -> DataFrame:
    """Each non-NULL value in more than one row: ``unique_field`` and ``n_records``."""
    c = _col(column)
    counts = df.where(c.isNotNull()).groupBy(c.alias("unique_field")).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def accepted_values(
    df: DataFrame,
    column: str | Column,
    allowed: list[str],
    case_blind: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Each non-NULL value not in ``allowed``: ``value_field`` and ``n_records``.

    Values compare exactly by default. ``case_blind`` lower-cases both sides (the reported value is
    the lower-cased one); ``collation`` (for example ``UNICODE_CI_AI``) compares under a collation.
    """
    c = _col(column)
    allowed_values = list(allowed)
    if case_blind:
        c = F.lower(c)
        allowed_values = [v.lower() for v in allowed_values]
    if collation:
        c = F.collate(c, collation)
        allowed_cols = [F.collate(F.lit(v), collation) for v in allowed_values]
        bad = ~c.isin(*allowed_cols)
    else:
        bad = ~c.isin(*allowed_values)
    counts = df.where(c.isNotNull() & bad).groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))
    return counts


def value_frequencies(df: DataFrame, column: str | Column) -> DataFrame:
    """Rows per distinct value of the column (NULL is one group): ``value`` and ``n_records``."""
    return df.groupBy(_col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


@dataclass(frozen=True)
class Check:
    """One data check of a column of a named relation."""

    kind: str  # not_null, unique or accepted_values
    relation: str
    column: str
    values: tuple[str, ...] = field(default=())

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.relation}_{self.column}"

    def violations(self, relations: dict[str, DataFrame]) -> DataFrame:
        df = relations[self.relation]
        if self.kind == "not_null":
            return not_null(df, self.column)
        if self.kind == "unique":
            return unique(df, self.column)
        if self.kind == "accepted_values":
            return accepted_values(df, self.column, list(self.values))
        raise ValueError(f"unknown check kind {self.kind!r}")


# The warehouse's twelve checks.
WAREHOUSE_CHECKS = [
    Check("not_null", "appointment_financials", "appointment_id"),
    Check("not_null", "appointment_financials", "total_cost"),
    Check("not_null", "dim_dentist", "dentist_id"),
    Check("not_null", "dim_patient", "patient_id"),
    Check("not_null", "dim_treatment", "treatment_id"),
    Check("not_null", "dim_treatment", "base_cost"),
    Check("unique", "appointment_financials", "appointment_id"),
    Check("unique", "dim_dentist", "dentist_id"),
    Check("unique", "dim_patient", "patient_id"),
    Check("unique", "dim_treatment", "treatment_id"),
    Check("accepted_values", "dim_dentist", "specialization", ("general dentist", "orthodontist", "implantologist")),
    Check("accepted_values", "dim_patient", "gender", ("male", "female")),
]


def _violation(check: Check, value: Column, n_records: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check"), value.cast("string").alias("value"), n_records.cast("bigint").alias("n_records")
    )


def _null_and_repeat_rows(df: DataFrame, nulls: list[Check], key: Check | None) -> DataFrame:
    """Violations of a relation's not-null checks and of one unique check, from one aggregation."""
    counts = df.groupBy(*([F.col(key.column).alias("_key")] if key else [])).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c.column).isNull()).alias(f"_nulls{i}") for i, c in enumerate(nulls)],
    )
    found = [_violation(c, F.lit(None), F.col(f"_nulls{i}")) for i, c in enumerate(nulls)]
    if key:
        repeated = F.col("_key").isNotNull() & (F.col("_rows") > 1)
        found.append(_violation(key, F.col("_key"), F.when(repeated, F.col("_rows")).otherwise(F.lit(0))))
    return counts.select(F.inline(F.filter(F.array(*found), lambda row: row["n_records"] > 0)))


def violation_rows(relations: dict[str, DataFrame], checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """The violations of every check in one table: ``check``, ``value`` (as text) and ``n_records``,
    the rows that hold the value. NULLs are counted, in one row or several, with a NULL value.

    A relation's not-null checks and its first unique check share one pass over it.
    """
    parts = []
    for relation in dict.fromkeys(c.relation for c in checks):
        mine = [c for c in checks if c.relation == relation]
        nulls = [c for c in mine if c.kind == "not_null"]
        key = next((c for c in mine if c.kind == "unique"), None)
        if nulls or key:
            parts.append(_null_and_repeat_rows(relations[relation], nulls, key))
        for c in mine:
            if c not in nulls and c != key:
                v = c.violations(relations)
                parts.append(v.select(F.inline(F.array(_violation(c, F.col(v.columns[0]), F.col("n_records"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_check_results(
    spark: SparkSession,
    relations: dict[str, DataFrame],
    out_dir: str,
    checks: list[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Keep the offending rows of every check under ``out_dir/failures`` (one folder per failing
    check) and write the report, derived from them, to ``out_dir/report``; returns the report.

    Two jobs in all: one evaluates every check, one counts the kept rows per check.
    """
    failures_path = f"{out_dir}/failures"
    violation_rows(relations, checks).write.mode("errorifexists").partitionBy("check").parquet(failures_path)
    kept = spark.read.schema("value string, n_records bigint, check string").parquet(failures_path)
    counts = kept.groupBy("check").agg(F.count(F.lit(1)).alias("n_values"), F.sum("n_records").alias("n_rows"))
    names = spark.createDataFrame([(c.name, c.kind) for c in checks], "check string, kind string")
    # A NULL offends by itself, a repeated or unexpected value once however many rows hold it.
    failures = F.when(F.col("kind") == "not_null", F.col("n_rows")).otherwise(F.col("n_values"))
    report = (
        names.join(F.broadcast(counts), "check", "left")
        .select(
            "check",
            F.when(F.col("n_values").isNull(), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
        )
    )
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# The same results in DuckDB SQL for the default checks: the KPI rows' appointment_id (rows of
# ``appointments`` with total_cost > 0) and the put log's sensor Status.
CHECK_NOT_NULL_SQL = "SELECT appointment_id FROM appointments WHERE total_cost > 0 AND appointment_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT appointment_id AS unique_field, count(*) AS n_records FROM appointments
WHERE total_cost > 0 AND appointment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT structured.Status AS value_field, count(*) AS n_records FROM store_envelopes
WHERE structured.Status IS NOT NULL AND structured.Status NOT IN ('OK', 'WARNING', 'ERROR') GROUP BY 1
"""

CHECK_ACCEPTED_VALUES_CASE_BLIND_SQL = """
SELECT lower(structured.Status) AS value_field, count(*) AS n_records FROM store_envelopes
WHERE structured.Status IS NOT NULL AND lower(structured.Status) NOT IN ('ok', 'warning', 'error') GROUP BY 1
"""
