"""Staged appointment CSV files, stored one physical line per row (file_name, line_no, line).

Each file is one CSV whose line 1 is the header. Byte-order marks, trailing carriage returns and
empty lines are dropped; fields split at commas outside double quotes and are trimmed, as are the
header names. A data line is valid when its ids parse as 64-bit integers, its date as a real
yyyy-MM-dd date and its amounts as decimals of at most two places fitting decimal(12,2).

Two bindings exist. By position the header is ignored and a line must have exactly eight fields in
the fact table's order. By name (case ignored) the header must name each fact column once, other
columns are ignored, and a line needs as many fields as its header.

Every step is a per-line expression, a join of lines to their file's header, or a per-file count
that Spark combines map-side; no file is ever gathered into one task. The header side of the join
holds one row per file, computed once (checkpointed) from the files' first lines: it is broadcast
when a count shows it small, and otherwise the join shuffles, with adaptive execution splitting a
very large file's lines across tasks (skew join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.csvtext import clean_line, parse_amount, parse_iso_date, parse_long, split_fields
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from starmart.schemas import AMOUNT_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, ID_COLUMNS

LOADED_COLUMNS = ["file_name", "line_no"] + FACT_COLUMNS
LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())] + list(FACT_SCHEMA.fields)
)


def cleaned(lines: DataFrame) -> DataFrame:
    """Non-empty lines with the byte-order mark and carriage return removed, plus their fields."""
    text = clean_line(F.col("line"))
    return (
        lines.select(
            "file_name",
            "line_no",
            F.regexp_replace(F.col("line"), "\r$", "").alias("raw"),
            text.alias("text"),
        )
        .where(F.col("text") != "")
        .withColumn("fields", split_fields(F.col("text")))
    )


def _parse(column: str, text: Column) -> Column:
    if column in ID_COLUMNS:
        return parse_long(text)
    if column in AMOUNT_COLUMNS:
        return parse_amount(text)
    return parse_iso_date(text)


def _bound(rows: DataFrame, texts: dict[str, Column], shape_ok: Column, header_ok: Column) -> DataFrame:
    """Typed fact columns and the reject ``reason`` (NULL when valid) of each data line.

    Each field is parsed once, behind a one-row generator; the reason is then read off the parsed
    values, so a later filter on it does not parse the fields again. Fields are only looked at when
    the header and the field count allow it.
    """
    keep = header_ok & shape_ok
    parsed = F.struct(
        header_ok.alias("_header_ok"),
        shape_ok.alias("_shape_ok"),
        *[F.when(keep, _parse(c, t)).alias(c) for c, t in texts.items()],
    )
    typed = rows.select("file_name", "line_no", F.col("raw").alias("line"), F.inline(F.array(parsed)))
    all_valid = F.lit(True)
    for c in FACT_COLUMNS:
        all_valid = all_valid & F.col(c).isNotNull()
    reason = (
        F.when(~F.col("_header_ok"), F.lit("header"))
        .when(~F.coalesce(F.col("_shape_ok"), F.lit(False)), F.lit("field_count"))
        .when(~all_valid, F.lit("bad_value"))
    )
    return typed.select("file_name", "line_no", "line", reason.alias("reason"), *FACT_COLUMNS)


def _equals(value: str):
    return lambda x: x == F.lit(value)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a non-empty header line: lower-cased names, each fact column's
    position, and whether the header is complete (every fact column named exactly once). Reads
    only the first line of each file."""
    first = lines.where(F.col("line_no") == 1).select("file_name", clean_line(F.col("line")).alias("text"))
    names = F.transform(split_fields(F.col("text")), lambda x: F.lower(x))
    h = first.where(F.col("text") != "").select("file_name", names.alias("names"))
    positions = [F.array_position(F.col("names"), c).cast("int").alias(f"pos_{c}") for c in FACT_COLUMNS]
    complete = F.lit(True)
    for c in FACT_COLUMNS:
        complete = complete & (F.size(F.filter(F.col("names"), _equals(c))) == 1)
    return h.select("file_name", F.size("names").alias("n_header_fields"), *positions, complete.alias("header_complete"))


def bind_by_name(lines: DataFrame, max_broadcast_files: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every data line bound by header name: file_name, line_no, line (raw, carriage return removed),
    ``reason`` (NULL when valid; ``header`` if the file's header is incomplete, else ``field_count``,
    else ``bad_value``) and the eight typed fact columns."""
    data = cleaned(lines.where(F.col("line_no") > 1))
    header_side = broadcast_if_small(headers(lines), max_broadcast_files, materialize=True)
    bound = data.join(header_side, "file_name", "left")
    texts = {c: F.element_at(F.col("fields"), F.greatest(F.col(f"pos_{c}"), F.lit(1))) for c in FACT_COLUMNS}
    header_ok = F.coalesce(F.col("header_complete"), F.lit(False))
    shape_ok = F.size("fields") == F.col("n_header_fields")
    return _bound(bound, texts, shape_ok, header_ok)


def bind_by_position(lines: DataFrame) -> DataFrame:
    """Every data line bound by position (the header ignored): exactly eight fields in fact order."""
    data = cleaned(lines.where(F.col("line_no") > 1))
    texts = {c: F.element_at(F.col("fields"), i + 1) for i, c in enumerate(FACT_COLUMNS)}
    return _bound(data, texts, F.size("fields") == len(FACT_COLUMNS), F.lit(True))


def file_report(lines: DataFrame, bound: DataFrame) -> DataFrame:
    """Per file: data lines, invalid data lines, and ``loaded`` when it has lines and none invalid."""
    data = bound.select("file_name", F.lit(1).alias("line"), F.col("reason").isNotNull().cast("int").alias("invalid"))
    # Every line adds a zero, so that files without data lines are listed too.
    every = lines.select("file_name", F.lit(0).alias("line"), F.lit(0).alias("invalid"))
    report = data.unionAll(every).groupBy("file_name").agg(
        F.sum("line").alias("n_lines"), F.sum("invalid").alias("n_invalid")
    )
    status = F.when((F.col("n_lines") > 0) & (F.col("n_invalid") == 0), F.lit("loaded")).otherwise(F.lit("rejected"))
    return report.withColumn("status", status)


def accepted_rows(bound: DataFrame) -> DataFrame:
    """Rows of files in which every data line is valid (files without data lines have none)."""
    bad_files = bound.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return bound.join(broadcast_if_small(bad_files, materialize=True), "file_name", "left_anti").select(*LOADED_COLUMNS)


def valid_rows(bound: DataFrame) -> DataFrame:
    """Valid lines of files whose header is complete, each line on its own."""
    return bound.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def line_rejects(bound: DataFrame) -> DataFrame:
    """Invalid data lines with the reason."""
    return bound.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def binding_mismatches(lines: DataFrame) -> DataFrame:
    """Files whose header is not the eight fact column names in the fact table's order: the header
    (names trimmed, lower-cased, joined by ',') and its column count."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(clean_line(F.col("line")), ","), lambda x: F.lower(F.trim(x))).alias("names"),
    )
    joined = F.array_join(F.col("names"), ",")
    return header.where(joined != ",".join(FACT_COLUMNS)).select(
        "file_name", joined.alias("header"), F.size("names").cast("int").alias("n_columns")
    )


def file_overlaps(lines: DataFrame, valid: DataFrame, facts: DataFrame) -> DataFrame:
    """Per staged file, how many of its appointment ids are stored already or come in other files too.

    ``valid`` holds the files' valid rows. The file that shares most ids with it is named as closest, of
    several the first by name. Ids that the same files hold are counted together first, so a file staged
    twice costs one pair of files, not one per id. The number of pairs is that of files sharing an id.
    """
    staged = valid.select("appointment_id", "file_name", F.lit(False).alias("stored"))
    known = facts.select("appointment_id", F.lit(None).cast("string").alias("file_name"), F.lit(True).alias("stored"))
    ids = staged.union(known).where("appointment_id IS NOT NULL").groupBy("appointment_id")
    held = ids.agg(F.array_sort(F.collect_set("file_name")).alias("files"), F.max("stored").alias("stored"))
    held = held.where(F.size("files") > 0).groupBy("files", "stored").agg(F.count(F.lit(1)).alias("n"))
    held = held.withColumn("file_name", F.explode("files"))
    counts = held.groupBy("file_name").agg(
        F.sum("n").alias("n_ids"),
        F.sum(F.when(F.col("stored"), F.col("n"))).alias("n_stored"),
        F.sum(F.when(F.size("files") > 1, F.col("n"))).alias("n_in_other_files"),
    )
    pairs = held.where(F.size("files") > 1).select("file_name", F.explode("files").alias("other"), "n")
    pairs = pairs.where("file_name <> other").groupBy("file_name", "other").agg(F.sum("n").alias("n_shared"))
    most = F.min(F.struct((-F.col("n_shared")).alias("fewer"), "other"))
    closest = pairs.groupBy("file_name").agg(most.alias("most")).select(
        "file_name", F.col("most.other").alias("closest_file"), (-F.col("most.fewer")).alias("n_shared")
    )
    every = lines.select("file_name").distinct().join(counts, "file_name", "left").join(closest, "file_name", "left")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("n_ids", "n_stored", "n_in_other_files", "n_shared")}
    columns = ["file_name", "n_ids", "n_stored", "n_in_other_files", "closest_file", "n_shared"]
    return every.withColumns(zero).select(columns)


# The same results in DuckDB SQL, over the stored ``appointment_csv_lines`` table.
_DUCK_FIELD = """CASE WHEN length(trim(f)) >= 2 AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
     THEN trim(replace(substr(trim(f), 2, length(trim(f)) - 2), '""', '"')) ELSE trim(f) END"""
_DUCK_SPLIT = (
    "list_transform(regexp_extract_all(',' || text, ',((?:[^,\"]+|\"(?:[^\"]+|\"\")*(?:\"|$))*)', 1), "
    f"lambda f: {_DUCK_FIELD})"
)
_DUCK_LINES = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS raw,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS text
  FROM appointment_csv_lines),
c AS (SELECT *, {_DUCK_SPLIT} AS fields FROM l WHERE text <> ''),
h AS (SELECT file_name, list_transform(fields, lambda x: lower(x)) AS names FROM c WHERE line_no = 1),
hp AS (SELECT file_name, len(names) AS n_header,
  {", ".join(f"list_position(names, '{c}') AS p_{c}" for c in FACT_COLUMNS)},
  {" AND ".join(f"len(list_filter(names, lambda x: x = '{c}')) = 1" for c in FACT_COLUMNS)} AS complete
  FROM h),
d AS (SELECT c.*, hp.* EXCLUDE (file_name) FROM c LEFT JOIN hp USING (file_name) WHERE c.line_no > 1),
t AS (SELECT file_name, line_no, raw, fields, coalesce(complete, false) AS complete,
  len(fields) = n_header AS count_ok,
  {", ".join(f"fields[p_{c}] AS v_{c}" for c in FACT_COLUMNS)},
  len(fields) = 8 AS pos_count_ok,
  {", ".join(f"fields[{i + 1}] AS w_{c}" for i, c in enumerate(FACT_COLUMNS))}
  FROM d)
"""


def _duck_parse(c: str, v: str) -> str:
    if c in ID_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
    if c in AMOUNT_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]{{0,2}})?|[.][0-9]{{1,2}})') "
            f"THEN TRY_CAST({v} AS DECIMAL(12,2)) END"
        )
    return f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE) END"


def _duck_bound(prefix: str, count_ok: str, complete: str) -> str:
    typed = ", ".join(f"{_duck_parse(c, prefix + c)} AS {c}" for c in FACT_COLUMNS)
    valid = " AND ".join(f"({_duck_parse(c, prefix + c)}) IS NOT NULL" for c in FACT_COLUMNS)
    return f"""{_DUCK_LINES},
b AS (SELECT file_name, line_no, raw AS line, {typed},
  CASE WHEN NOT {complete} THEN 'header' WHEN NOT coalesce({count_ok}, false) THEN 'field_count'
       WHEN NOT coalesce({valid}, false) THEN 'bad_value' END AS reason
  FROM t)"""


_DUCK_BY_NAME = _duck_bound("v_", "count_ok", "complete")
_DUCK_BY_POSITION = _duck_bound("w_", "pos_count_ok", "true")
_LOADED = ", ".join(["file_name", "line_no"] + FACT_COLUMNS)

LOAD_BY_NAME_SQL = f"""{_DUCK_BY_NAME}
SELECT {_LOADED} FROM b WHERE file_name NOT IN (SELECT file_name FROM b WHERE reason IS NOT NULL)"""

LOAD_BY_POSITION_SQL = f"""{_DUCK_BY_POSITION}
SELECT {_LOADED} FROM b WHERE file_name NOT IN (SELECT file_name FROM b WHERE reason IS NOT NULL)"""

LINE_REJECTS_SQL = f"""{_DUCK_BY_NAME}
SELECT file_name, line_no, line, reason FROM b WHERE reason IS NOT NULL"""

CONVERT_TO_PARQUET_SQL = f"""{_DUCK_BY_NAME}
SELECT {_LOADED} FROM b WHERE reason IS NULL"""

FILE_REPORT_SQL = f"""{_DUCK_BY_NAME},
f AS (SELECT DISTINCT file_name FROM appointment_csv_lines),
r AS (SELECT file_name, count(*) AS n_lines, count(reason) AS n_invalid FROM b GROUP BY file_name)
SELECT f.file_name, coalesce(n_lines, 0) AS n_lines, coalesce(n_invalid, 0) AS n_invalid,
       CASE WHEN coalesce(n_lines, 0) > 0 AND coalesce(n_invalid, 0) = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM f LEFT JOIN r USING (file_name)"""

BINDING_MISMATCH_SQL = f"""
SELECT file_name, array_to_string(names, ',') AS header, CAST(len(names) AS INTEGER) AS n_columns FROM (
  SELECT file_name, list_transform(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), ','),
                                   lambda x: lower(trim(x))) AS names
  FROM appointment_csv_lines WHERE line_no = 1)
WHERE array_to_string(names, ',') <> '{",".join(FACT_COLUMNS)}'"""


# Over ``appointments`` too.
FILE_OVERLAPS_SQL = f"""
WITH f AS (SELECT DISTINCT file_name FROM appointment_csv_lines),
i AS (SELECT DISTINCT file_name, appointment_id AS id FROM ({CONVERT_TO_PARQUET_SQL})),
s AS (SELECT DISTINCT appointment_id AS id FROM appointments),
h AS (SELECT id, count(*) AS n_files FROM i GROUP BY id),
c AS (SELECT i.file_name, count(*) AS n_ids, count(s.id) AS n_stored, count(*) FILTER (n_files > 1) AS n_in_other_files
      FROM i JOIN h USING (id) LEFT JOIN s USING (id) GROUP BY i.file_name),
p AS (SELECT a.file_name, b.file_name AS other, count(*) AS n FROM i a JOIN i b ON a.id = b.id AND a.file_name <> b.file_name
      GROUP BY 1, 2),
m AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, other) = 1)
SELECT f.file_name, coalesce(n_ids, 0) AS n_ids, coalesce(n_stored, 0) AS n_stored,
       coalesce(n_in_other_files, 0) AS n_in_other_files, m.other AS closest_file, coalesce(m.n, 0) AS n_shared
FROM f LEFT JOIN c USING (file_name) LEFT JOIN m USING (file_name)
"""
