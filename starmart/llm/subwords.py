"""Subword ids of whole texts, as the `tokenizers` library gives them for a byte-level BPE file.

Most texts go through the rank file of the same vocabulary, which holds the same merges and gives
the same ids several times faster. Whatever the two libraries could treat differently goes to
`tokenizers` itself: special strings, characters beyond Latin letters and common marks, and words
too long for the faster one. Long texts are cut before a single space between two visible
characters, or after an East Asian comma or full stop. A byte-level BPE always starts a new word
there, so the joined ids are the text's ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# How a byte-level BPE cuts a text into words before it merges bytes.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts without two white spaces in a row. It never looks ahead, so it runs on the faster engine.
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_GAP = re.compile(r"\s\s")
# Visible characters that no library takes for white space: printable ASCII and Latin letters.
_VISIBLE = "!-~¡-ɏ"
# Blocks of any script that hold no white space.
_SOLID = "!-~\u00a1-\u167f\u2e80-\u2fff\u3001-\ud7ff"
# Han, kana and Hangul, which often go without spaces, and the marks after which a word starts there.
_EAST_ASIAN = "\u4e00-\u9fcc\u3041-\u3096\u30a1-\u30fa\uac00-\ud7a3"
_CUT = re.compile(f"(?<=[{_SOLID}])(?= [{_SOLID}])|(?<=[、。，！？；：])(?=[{_EAST_ASIAN}])")
_USUAL = re.compile(f"[\t\n\r {_VISIBLE}]*")
LONG_WORD = 1000
LONG_TEXT = 1 << 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_pieces(text: str, most_chars: int = LONG_TEXT) -> list[str]:
    """``text`` in pieces of about ``most_chars``, cut only where a new word starts in any case."""
    pieces, start = [], 0
    while len(text) - start > most_chars:
        cut = _CUT.search(text, start + most_chars)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def has_long_word(text: str) -> bool:
    """Whether more than ``LONG_WORD`` characters follow one another without a space."""
    start = 0
    while len(text) - start > LONG_WORD:
        space = text.rfind(" ", start, start + LONG_WORD + 1)
        if space < 0:
            return True
        start = space + 1
    return False


def needs_exact_library(text: str) -> bool:
    """Whether ``text`` holds special strings, unusual characters or very long words or gaps."""
    return (
        "<|" in text
        or _USUAL.fullmatch(text) is None
        or has_long_word(text)
        or " " * LONG_WORD in text
    )


class SubwordEncoder:
    """Encodes with ``<folder>/<name>.json`` and its rank file ``<folder>/<name>.tiktoken``.

    No begin or end tokens are added, nothing is truncated or padded, and special strings inside a
    text become their special ids, which is the default of `tokenizers`.
    """

    def __init__(self, name: str, folder: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_file(tokenizer_file(f"{name}.json", folder))
        self._exact.no_truncation()
        self._exact.no_padding()
        with open(tokenizer_file(f"{name}.tiktoken", folder), "rb") as lines:
            ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, lines)}
        self._fast, self._spaced = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (WORD_PATTERN, SPACED_PATTERN)
        )

    def _encode_piece(self, piece: str) -> np.ndarray:
        if needs_exact_library(piece):
            ids = self._exact.encode(piece, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)
        library = self._fast if _GAP.search(piece) else self._spaced
        return np.asarray(library.encode_to_numpy(piece, disallowed_special=()), np.uint32)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        pieces = [self._encode_piece(piece) for piece in safe_pieces(text)]
        return pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


@lru_cache(maxsize=2)
def encoder(name: str, folder: str | None = None) -> SubwordEncoder:
    """The process's encoder, loaded once for all tasks that the process runs."""
    return SubwordEncoder(name, folder)


def byte_batches(sizes: Sequence[int], most_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges (start, end) of about ``most_bytes`` in all, at least one element each."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most_bytes:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)
