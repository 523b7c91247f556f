"""Near-duplicate documents by order-keeping MinHash and banded alignment."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import keep_rows, materialize, text_or_empty

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares one sketch of three shingles with probability 0.51, and at least
# one of ten with probability 0.999.
SKETCHES = 10
SKETCH_SHINGLES = 3
CHUNK = 512

_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(4).integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word runs in order, each labelled with its occurrence number.

    Words are lower-cased and marks ignored. A text of fewer words is one run, and a text without
    words stands for itself, so no text is without a shingle and no two shingles of one are equal.
    """
    words = _WORD.findall(text.lower()) or [text]
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.full(runs, len(words[:SHINGLE_WORDS]), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out = _mix(out * _ODD + hashes[i : i + runs])
    order = np.argsort(out, kind="stable")
    ranked, places = out[order], np.arange(runs)
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
        out[order] = np.where(occurrence > 0, _mix(ranked + occurrence.astype(np.uint64)), ranked)
    return out


def sketches(labelled: np.ndarray) -> np.ndarray:
    """Per random ranking of the shingles, the lowest three in the order that the text has them."""
    ranks = _mix(labelled ^ _SEEDS)
    if ranks.shape[1] > SKETCH_SHINGLES:
        lowest = np.sort(np.argpartition(ranks, SKETCH_SHINGLES - 1)[:, :SKETCH_SHINGLES])
        ranks = np.take_along_axis(ranks, lowest, 1)
    out = np.zeros(SKETCHES, np.uint64)
    for column in ranks.T:
        out = _mix(out * _ODD + column)
    return out.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the texts of shingles ``a`` and ``b`` are alike in content and order.

    Their best alignment matches m shingles in order; m / (len(a) + len(b) - m) must reach
    ``similarity``. That bounds how far apart matched places can be, so only a band is searched. As
    no shingle repeats, the alignment is the longest rising sequence of matched places.
    """
    needed = math.ceil(similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9)
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = max(len(a), len(b)) - needed
    near = np.abs(in_a - in_b) <= band
    in_a, in_b = in_a[near], in_b[near]
    if len(in_a) < needed:
        return False
    tails: list[int] = []
    for place in in_b[np.argsort(in_a)].tolist():
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return len(tails) >= needed


def _shared(texts: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two texts share."""
    all_ids = np.unique(np.concatenate(texts), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    common = np.flatnonzero(np.bincount(all_ids) > 1)
    column = np.full(all_ids.max() + 1, -1)
    column[common] = np.arange(len(common))
    column = column[all_ids]
    counts = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, len(common), 2048):
        here = (column >= start) & (column < start + 2048)
        block = np.zeros((len(texts), min(2048, len(common) - start)), np.float32)
        block[owner[here], column[here] - start] = 1
        counts += block @ block.T
    return counts


def link_bucket(keys: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """Links that connect all texts of one bucket which chains of near-duplicates connect.

    Every two texts are compared by the shingles they share, which bounds their similarity from
    above; the rest is aligned, unless earlier links connect the two already.
    """
    labelled = [shingles(text) for text in texts]
    sizes = np.array([len(x) for x in labelled], np.float64)
    shared = _shared(labelled)
    alike = shared >= SIMILARITY / (1 + SIMILARITY) * (sizes[:, None] + sizes) - 1e-6
    first, second = np.nonzero(np.triu(alike, 1))
    closest = np.argsort(-(shared[first, second] / (sizes[first] + sizes[second])), kind="stable")
    group, links = np.arange(len(keys)), []
    for i, j in zip(first[closest].tolist(), second[closest].tolist(), strict=True):
        if group[i] != group[j] and aligned(labelled[i], labelled[j]):
            links.append((keys[i], keys[j]))
            group[group == group[j]] = group[i]
    return links


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([sketches(shingles(t.as_py())) for t in batch.column(2)], np.int64)
        names = [f"sketch{i}" for i in range(SKETCHES)]
        columns = rows.reshape(-1, SKETCHES).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c) for c in columns)],
            names=["doc_id", "text_sha256", *names],
        )


def _link_rows(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates("text_sha256")
    return pd.DataFrame(
        link_bucket(group["text_sha256"].tolist(), group["text"].tolist()), columns=["a", "b"]
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups documents that chains of near-duplicates connect; the smallest identifier stays.

    Two texts are near-duplicates if an alignment of their five-word shingles matches 0.8 of them.
    Identical texts are compared once. Ten sketches per text, each of three shingles in text order,
    put texts into buckets; within a bucket every two texts are compared, in chunks when it is
    large. Buckets with the same members are compared once. Groups are the connected components.

    Returns one row per row of ``docs``: doc_id, group_id (smallest identifier), group_size, kept,
    text_sha256. Null and empty texts are one group. Null identifiers count as largest. Repeated rows
    are marked alike. An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    ).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"sketch{i} long" for i in range(SKETCHES))
    members = materialize(
        rows.mapInArrow(_sketch_rows, f"doc_id {id_type}, text_sha256 string, {columns}"), "sketches"
    )

    texts = members.groupBy("text_sha256").agg(
        *(F.first(f"sketch{i}").alias(f"sketch{i}") for i in range(SKETCHES))
    )
    in_bucket = materialize(
        texts.select(
            "text_sha256",
            F.posexplode(F.array(*(f"sketch{i}" for i in range(SKETCHES)))).alias("number", "sketch"),
        ),
        "buckets",
    )
    member_hash = F.xxhash64("text_sha256").cast("decimal(38,0)")
    buckets = (
        in_bucket.groupBy("number", "sketch")
        .agg(F.count("*").alias("texts"), F.sum(member_hash).alias("same"))
        .filter("texts > 1")
        .groupBy("texts", "same")
        .agg(F.min(F.struct("number", "sketch")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("texts") / CHUNK).cast("int").alias("chunks"))
    )
    # A text of a bucket with several chunks goes to every pair of chunks that holds its own.
    own = F.pmod(F.xxhash64(F.lit(1), "text_sha256"), "chunks").cast("int")
    other = F.explode(
        F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("own"))
        )
    )
    places = (
        in_bucket.join(buckets, ["number", "sketch"])
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            "text_sha256",
            "number",
            "sketch",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    wanted = rows.select("text_sha256", "text").join(places, "text_sha256", "left_semi")
    links = materialize(
        places.join(wanted.dropDuplicates(["text_sha256"]), "text_sha256")
        .groupBy("number", "sketch", "low", "high")
        .applyInPandas(_link_rows, "a string, b string"),
        "near-links",
    )

    groups = connected_components(links).withColumnRenamed("node", "text_sha256")
    grouped = members.select("doc_id", "text_sha256").join(groups, "text_sha256", "left")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "text_sha256")), "near-groups"
    )
    sizes = grouped.groupBy("component").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")).alias("first"),
    )
    return grouped.join(sizes, "component").select(
        "doc_id",
        F.col("first.doc_id").alias("group_id"),
        "group_size",
        (
            F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
            & (F.col("text_sha256") == F.col("first.text_sha256"))
        ).alias("kept"),
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    found = near_duplicates(docs, id_column, text_column)
    return keep_rows(docs, found.filter("kept"), id_column, text_column)
