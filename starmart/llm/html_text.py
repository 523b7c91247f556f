"""Main text of web pages by deducing the template that the pages of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.html_blocks import Page, in_article, parse_page
from starmart.llm.storage import materialize, text_or_empty

# An element belongs to a template if so many of the host's pages have it.
ELEMENT_SHARE = 0.5
# A text that so many different pages repeat at the same place is part of the template. One page can't tell.
TEXT_SHARE, TEXT_PAGES = 0.9, 2
# A container is entered while it holds so much of the text around it.
MAIN_SHARE = 0.6
CONTAINERS = frozenset("html body div section article main table tbody tr td center".split())


def _text_id(path: str, text: str) -> int:
    return np.uint64(xxhash.xxh3_64_intdigest(f"{path}\n{text}")).astype(np.int64).item()


def _content_id(page: Page) -> int:
    """Equal for pages of the same article, or of the same text if they have no article element."""
    texts = [(in_article(block.path), block.text) for block in page.blocks if not block.boilerplate]
    inside = [text for within, text in texts if within]
    return _text_id("", "\n".join(inside or [text for _, text in texts]))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, its elements and texts with their number; the empty path stands for the page."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("row", "page", "path", "text_id", "times", "chars", "own")}

        def add(*values, rows=rows) -> None:
            for column, value in zip(rows.values(), values, strict=True):
                column.append(value)

        for i, source in enumerate(batch.column(1)):
            page = parse_page(source.as_py())
            content = _content_id(page)
            chars: dict[str, int] = {}
            texts: dict[tuple[str, int], int] = {}
            own: dict[str, int] = {}
            for block in page.blocks:
                if not block.boilerplate:
                    chars[block.path] = chars.get(block.path, 0) + len(block.text) - block.linked
                    key = block.path, _text_id(block.path, block.text)
                    texts[key] = texts.get(key, 0) + 1
                    if 2 * block.linked < len(block.text):
                        own[block.path] = _text_id(str(own.get(block.path)), block.text)
            add(i, content, "", None, 1, chars.get("", 0), own.get(""))
            for path, times in page.elements.items():
                add(i, content, path, None, times, max(0, chars.get(path, 0)), own.get(path))
            for (_, text_id), times in texts.items():
                add(i, content, "", text_id, times, 0, None)
        of = pa.array(rows["row"], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(of),
                pa.array(rows["page"], pa.int64()),
                pa.array(rows["path"], pa.string()),
                pa.array(rows["text_id"], pa.int64()),
                pa.array(rows["times"], pa.int32()),
                pa.array(rows["chars"], pa.int64()),
                pa.array(rows["own"], pa.int64()),
            ],
            names=["host", "page", "path", "text_id", "times", "chars", "own"],
        )


def main_container(elements: pd.DataFrame) -> str:
    """The template element that holds the pages' own text.

    ``elements`` has path, chars, once (never twice in a page), varies (its text differs between pages)
    and vector (equal for elements that the same pages have equally often). Elements of one vector form a class. From the page down,
    the search enters the fullest single element of a class of two or more, while it holds most of
    the text; it ends at an article, and where text that varies stands beside the fullest element,
    unless that leads to an article.
    """
    held = dict.fromkeys(["", *elements["path"]], 0)
    for path, chars in zip(elements["path"], elements["chars"], strict=True):
        while True:
            held[path] = held.get(path, 0) + chars
            if not path:
                break
            path = path.rpartition("/")[0]
    shared = elements.groupby("vector")["path"].transform("size") > 1
    single = [
        path
        for path in elements["path"][elements["once"] & shared]
        if path.rpartition("/")[2].split(".")[0] in CONTAINERS
    ]
    varying = list(elements["path"][elements["varies"]])
    main = ""
    while True:
        tag = main.rpartition("/")[2].split(".")[0]
        inner = [path for path in single if path.startswith(f"{main}/")]
        fullest = max(inner, key=lambda path: (held[path], -len(path)), default=None)
        if tag in ("article", "main") or not fullest or held[fullest] < MAIN_SHARE * held[main]:
            return main
        to_article = any(in_article(path) for path in single if f"{path}/".startswith(f"{fullest}/"))
        beside = (path for path in varying if f"{path}/".startswith(f"{main}/"))
        if not to_article and any(not f"{path}/".startswith(f"{fullest}/") for path in beside):
            return main
        main = fullest


def _template(rows: pd.DataFrame) -> pd.DataFrame:
    elements = rows[rows["text_id"].isna() & (rows["path"] != "")]
    texts = [int(text_id) for text_id in rows["text_id"].dropna()]
    return pd.DataFrame(
        {"host": [rows["host"].iloc[0]], "main": [main_container(elements)], "fixed": [texts]}
    )


def page_text(source: str, main: str | None, fixed: set[int]) -> str:
    """The page's blocks in its main container, without boilerplate and the template's own texts.

    Inside an article element repeated texts are the article's own.
    """
    page = parse_page(source)
    main = main if main in page.elements else ""
    return "\n".join(
        block.text
        for block in page.blocks
        if not block.boilerplate
        and (not main or block.path == main or block.path.startswith(f"{main}/"))
        and (in_article(block.path) or not fixed or _text_id(block.path, block.text) not in fixed)
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            page_text(source.as_py(), main.as_py(), set(fixed.as_py() or ()))
            for source, main, fixed in zip(*batch.columns[2:], strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"],
        )


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The article of every page, without what stands around it.

    Elements and texts that the same pages of a host have equally often form classes; those that
    most pages share make up the host's template. Of its slots, the one that holds most of the pages'
    own text is extracted. Elements marked as menus, footers, adverts, comments and the like are left
    out. Pages of the same content count once. Sums over pages stand for the occurrence vectors, so a host of any size combines
    to one row per element and task.

    Returns one row per row of ``pages``: page_id, url, text (blocks joined by line ends) and n_chars.
    Null and empty pages have an empty text. Pages without a host in their url share one template.
    Repeated rows get equal texts, an empty table gives an empty result, and other columns are not
    read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    kinds = [pages.schema[name].dataType.simpleString() for name in (id_column, url_column)]
    source = text_or_empty(html_column)
    counted = (
        pages.select(host.alias("host"), source)
        .mapInArrow(
            _occurrences,
            "host string, page long, path string, text_id long, times int, chars long, own long",
        )
        # Copies of a page count once, or a much copied article would pass for the template.
        .groupBy("host", "page", "path", "text_id")
        .agg(F.max("times").alias("times"), F.max("chars").alias("chars"), F.max("own").alias("own"))
        .groupBy("host", "path", "text_id")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).cast("string").alias("vector"),
            (F.max("times") == 1).alias("once"),
            F.sum("chars").alias("chars"),
            # A single page cannot tell its own text from a template's.
            ((F.count("own") > 0) & ((F.count("*") == 1) | (F.min("own") != F.max("own")))).alias("varies"),
        )
    )
    counted = materialize(counted, "page-tokens")
    whole = counted.filter("path = '' AND text_id IS NULL").select("host", F.col("pages").alias("of"))
    is_text = F.col("text_id").isNotNull()
    common = F.when(is_text, (F.col("of") >= TEXT_PAGES) & (F.col("pages") >= TEXT_SHARE * F.col("of")))
    templates = materialize(
        # The pages' own texts go before the join, so a large host does not bring them all to one task.
        counted.filter(~is_text | (F.col("pages") >= TEXT_SHARE * TEXT_PAGES))
        .join(whole, "host")
        .filter(common.otherwise(F.col("pages") >= ELEMENT_SHARE * F.col("of")))
        .drop("of", "pages")
        # As text, since pandas would round whole numbers beside nulls.
        .withColumn("text_id", F.col("text_id").cast("string"))
        .groupBy("host")
        .applyInPandas(_template, "host string, main string, fixed array<long>"),
        "page-templates",
    )
    # The stored templates' size is known, so Spark broadcasts them only if they are small.
    return (
        pages.select(
            F.col(id_column).alias("page_id"),
            F.col(url_column).alias("url"),
            source.alias("html"),
            host.alias("host"),
        )
        .join(templates, "host", "left")
        .select("page_id", "url", "html", "main", "fixed")
        .mapInArrow(_texts, f"page_id {kinds[0]}, url {kinds[1]}, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
