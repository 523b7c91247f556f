"""Stream sources, triggers and batch-named folders shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# A backlog is taken in micro-batches of at most this many files (``availableNow`` still drains it).
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def stored_table_glob(tables_dir: str, name: str) -> str:
    """A glob naming one stored table's file(s), usable as a file stream source."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or a glob) as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(writer, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start with a checkpoint; ``processing_time`` (e.g. ``15 minutes``) runs on a timer, otherwise
    everything available is processed and the query stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, sorted; none if it does not exist."""
    _, p, fs = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def _committed(fs, jvm, folder, nested: bool) -> bool:
    if not nested:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    subs = [s for s in fs.listStatus(folder) if s.isDirectory()]
    return bool(subs) and all(fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")) for s in subs)


def committed_attempt(spark: SparkSession, batch_dir: str, nested: bool = False) -> str | None:
    """The first ``attempt-*`` folder of a batch whose write committed: it holds ``_SUCCESS``, or
    with ``nested`` every folder inside it does."""
    jvm, p, fs = _fs(spark, batch_dir)
    if not fs.exists(p):
        return None
    done = sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("attempt-") and _committed(fs, jvm, s.getPath(), nested)
    )
    return done[0] if done else None


def write_batch_once(spark: SparkSession, batch_dir: str, write: Callable[[str], None], nested: bool = False) -> str:
    """Write a micro-batch's output once: reuse a committed attempt (a replayed batch), otherwise
    call ``write`` with a new attempt folder. Nothing is deleted; an attempt that failed before its
    commit is simply never read."""
    done = committed_attempt(spark, batch_dir, nested)
    if done is not None:
        return done
    path = f"{batch_dir}/attempt-{uuid.uuid4().hex[:12]}"
    write(path)
    return path


def committed_batches(spark: SparkSession, root: str, nested: bool = False) -> dict[int, str]:
    """Batch id -> committed attempt folder, for every ``<root>/batch_id=<n>``."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out = {}
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isDirectory() and name.startswith("batch_id="):
            done = committed_attempt(spark, s.getPath().toString(), nested)
            if done is not None:
                out[int(name[len("batch_id="):])] = done
    return dict(sorted(out.items()))
