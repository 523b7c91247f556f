"""How the tokens of two tokenizers line up in whole texts, and how often each pair of ids does.

Both tokenizers spell the same bytes, so each token of a text ends at a byte offset. Where a token of
A and one of B end together, a group of tokens closes and the two are linked. Nearly all groups hold
one token of each side with the same bytes. A's id then tells B's, so these links are counted in a
vector as long as A's vocabulary. All other links are counted as pairs of ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.storage import text_or_empty
from starmart.llm.subwords import LONG_TEXT, SubwordEncoder, byte_batches, tokenizer_file

# Stands for a space inside the pieces of a sentencepiece vocabulary.
SPACE_MARK = "▁"
# The listed groups take several times the space of their texts, so a task holds few texts at once.
SLICE_BYTES = 1 << 20
_PIECE_CUT = re.compile(f"(?<=[^ {SPACE_MARK}])(?= [^ {SPACE_MARK}])")
_COMMA, _BAR, _SEMICOLON = b",|;"


class PlainEncoder(SubwordEncoder):
    """A byte-level BPE encoder for which special strings are text like any other."""

    def __init__(self, name: str, folder: str | None = None):
        super().__init__(name, folder)
        self._exact.encode_special_tokens = True
        ranked = [self._fast.decode_single_token_bytes(i) for i in range(self._fast.n_vocab)]
        special = range(len(ranked), self._exact.get_vocab_size())
        self.token_bytes = ranked + [self._exact.id_to_token(i).encode() for i in special]


class PieceEncoder:
    """Encodes with a sentencepiece model that puts a space before each text."""

    def __init__(self, name: str, folder: str | None = None):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=tokenizer_file(f"{name}.model", folder))
        self.token_bytes = [self._bytes(i) for i in range(self._model.vocab_size())]
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        self._cuts_words = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces)

    def _bytes(self, token: int) -> bytes:
        piece = self._model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(token) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``. A long one is cut before single spaces, if no piece reaches over them."""
        ids: list[int] = []
        start = 0
        while self._cuts_words and len(text) - start > LONG_TEXT:
            cut = _PIECE_CUT.search(text, start + LONG_TEXT)
            if cut is None:
                break
            ids += self._model.encode(text[start : cut.start()], num_threads=1)
            start = cut.start() + 1  # the model puts this space back
        return np.array(ids + self._model.encode(text[start:], num_threads=1), np.int64)


class Aligner:
    """Lines up byte-level BPE ``a`` over a space and the text with sentencepiece model ``b``."""

    def __init__(self, a: str, b: str, folder: str | None = None):
        self._a, self._b = PlainEncoder(a, folder), PieceEncoder(b, folder)
        self._a_bytes, self._b_bytes = self._a.token_bytes, self._b.token_bytes
        self._a_sizes = np.array([len(x) for x in self._a_bytes])
        self._b_sizes = np.array([len(x) for x in self._b_bytes])
        # Later entries win, so that a piece is preferred to the single byte that it also spells.
        same = {spelled: i for i, spelled in enumerate(self._b_bytes)}
        self.same_bytes = np.array([same.get(x, -1) for x in self._a_bytes])
        most = max(len(self._a_bytes), len(self._b_bytes))
        width = len(str(most - 1))
        digits = b"".join(str(i).encode().ljust(width, b"\0") for i in range(most))
        self._digits = np.frombuffer(digits, np.uint8).reshape(most, width)

    def _listing(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``, given which tokens close one."""
        last_a, last_b = np.flatnonzero(ends_a), np.flatnonzero(ends_b)
        before_a = np.concatenate([[0], last_b + 1])[np.cumsum(ends_a) - ends_a]
        places = np.arange(len(a)) + before_a, np.arange(len(b)) + last_a[np.cumsum(ends_b) - ends_b] + 1
        text = np.empty((len(a) + len(b), self._digits.shape[1] + 1), np.uint8)
        for place, ids, ends, mark in zip(places, (a, b), (ends_a, ends_b), (_BAR, _SEMICOLON), strict=True):
            text[place, :-1] = self._digits[ids]
            text[place, -1] = np.where(ends, mark, _COMMA)
        return text[text != 0][:-1].tobytes().decode()

    def align(self, text: str | None) -> tuple[int, int, str, bytes, bytes]:
        """Numbers of tokens of A and B, the groups, and the links: A's ids of those between two tokens
        with the same bytes (16 or 32 bits each), then pairs of ids (32 bits each) of all others."""
        if not text:
            return 0, 0, "", b"", b""
        whole = f" {text}"
        a, b = self._a.encode(whole).astype(np.int64), self._b.encode(text)
        spelled = whole.encode()
        at_a, at_b = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        # A has a token for every byte, so it always spells the text back. B may stumble over some characters.
        if at_a[-1] != len(spelled) or b"".join(map(self._b_bytes.__getitem__, b.tolist())) != spelled:
            return 0, 0, "", b"", b""
        is_end = np.zeros((2, len(spelled) + 1), bool)
        is_end[0, at_a] = is_end[1, at_b] = True
        ends_a, ends_b = is_end[1, at_a], is_end[0, at_b]
        link_a, link_b = a[ends_a], b[ends_b]
        same = self.same_bytes[link_a] == link_b
        others = np.stack([link_a[~same], link_b[~same]], axis=1)
        return len(a), len(b), self._listing(a, b, ends_a, ends_b), _packed(link_a[same]), _packed(others)


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """All numbers that the texts of a batch hold, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


@lru_cache(maxsize=1)
def aligner(a: str, b: str, folder: str | None = None) -> Aligner:
    """The process's aligner, loaded once for all tasks that the process runs."""
    return Aligner(a, b, folder)


def align_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    a: str = "byte_bpe_50k",
    b: str = "piece_bpe_32k",
    folder: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_links, groups, same_links, other_links.

    ``groups`` lists the ids of A and B in groups that cover the same bytes (``a1,a2|b1;a3|b2,b3``).
    The links are packed; ``link_counts`` and ``with_link_statistics`` read them. Null and empty texts,
    and those that a tokenizer can't spell back, have no tokens. Special strings are plain text.
    Repeated rows each get a row, a null identifier stays null and other columns are not read.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    schema = T.StructType(
        [
            rows.schema["doc_id"],
            *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_links")),
            T.StructField("groups", T.StringType()),
            *(T.StructField(name, T.BinaryType()) for name in ("same_links", "other_links")),
        ]
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a, b, folder).align
        for batch in batches:
            for start, end in byte_batches(pc.binary_length(batch["text"]).to_pylist(), SLICE_BYTES):
                part = batch.slice(start, end - start)
                found = [align(text) for text in part["text"].to_pylist()]
                n_a, n_b, groups, same, other = (list(x) for x in zip(*found, strict=True))
                links = [len(x) // 4 + len(y) // 8 for x, y in zip(same, other, strict=True)]
                columns = [part["doc_id"], *(pa.array(x, pa.int64()) for x in (n_a, n_b, links)), pa.array(groups)]
                columns += [pa.array(x, pa.binary()) for x in (same, other)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(aligned, schema)


def link_counts(
    aligned: DataFrame, a: str = "byte_bpe_50k", b: str = "piece_bpe_32k", folder: str | None = None
) -> DataFrame:
    """How often each pair of ids is linked in all texts: a_id, b_id, links.

    A task first sums its own texts. The shorter token of a pair ends the longer one, so there are at most
    as many pairs as the tokens of both vocabularies have bytes, however many texts there are (twice
    as many where a byte is also a piece).
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_bytes = aligner(a, b, folder).same_bytes
        same = np.zeros(len(same_bytes), np.int64)
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            same += np.bincount(_unpacked(batch["same_links"]), minlength=len(same))
            others = _unpacked(batch["other_links"]).reshape(-1, 2)
            found, times = np.unique(others[:, 0] << 32 | others[:, 1], return_counts=True)
            both, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            links = np.bincount(place, np.concatenate([links, times]), len(both)).astype(np.int64)
            pairs = both
        ids = np.flatnonzero(same)
        columns = [[ids, pairs >> 32], [same_bytes[ids], pairs & 0xFFFFFFFF], [same[ids], links]]
        arrays = [pa.array(np.concatenate(x)) for x in columns]
        yield pa.RecordBatch.from_arrays(arrays, ["a_id", "b_id", "links"])

    counts = aligned.select("same_links", "other_links").mapInArrow(counted, "a_id long, b_id long, links long")
    return counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def with_link_statistics(
    aligned: DataFrame, a: str = "byte_bpe_50k", b: str = "piece_bpe_32k", folder: str | None = None
) -> DataFrame:
    """``aligned`` without its packed links, plus what all texts tell about them: n_best and count_sum.

    ``count_sum`` adds up how often each link's pair of ids is linked in all texts; ``n_best`` counts the
    links with the highest such number of their B id. ``aligned`` should be stored, since it is read
    twice. The pairs' counts, bounded by the vocabularies, are sent to every task.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    counts = link_counts(aligned, a, b, folder).toArrow()
    a_ids, b_ids, links = (counts[name].to_numpy() for name in ("a_id", "b_id", "links"))
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, links)
    pairs = a_ids << 32 | b_ids
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], links[order], (links == highest[b_ids])[order])
    )
    kept = [name for name in aligned.columns if name not in ("same_links", "other_links")]
    schema = T.StructType([aligned.schema[name] for name in kept])
    schema = schema.add("n_best", T.LongType()).add("count_sum", T.LongType())

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = shared.value
        same_bytes = aligner(a, b, folder).same_bytes
        for batch in batches:
            same, others = _unpacked(batch["same_links"]), _unpacked(batch["other_links"]).reshape(-1, 2)
            place = np.searchsorted(
                known, np.concatenate([same << 32 | same_bytes[same], others[:, 0] << 32 | others[:, 1]])
            )
            sizes = [pc.binary_length(batch[name]).to_numpy(zero_copy_only=False) for name in ("same_links", "other_links")]
            texts = np.arange(len(batch))
            text = np.concatenate([np.repeat(texts, sizes[0] // 4), np.repeat(texts, sizes[1] // 8)])
            n_best, count_sum = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(n_best, text, best[place])
            np.add.at(count_sum, text, times[place])
            columns = [*(batch[name] for name in kept), pa.array(n_best), pa.array(count_sum)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return aligned.mapInArrow(rated, schema)
