"""Token counts and packed sequences against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import pack_documents
from starmart.llm.subwords import LONG_WORD, encoder, has_long_word, safe_pieces
from starmart.llm.token_counts import count_tokens

# Texts made up for the tests.
TEXTS = [
    "It's a dog's 'story'.  Two  spaces,\ttabs and\n\nlines \n here ",
    "special <|endoftext|> inside<|endoftext|>words",
    "日本語 mixed with Latin 　 and é ü ½ ²",
    "x" * 30_000,
    "many short words " * 20_000,
    " " * 3000 + "after a gap",
    "a\r\nb c d",
    "",
    None,
]
SCHEMA = "doc_id long, text string, part int, ids string, n_tokens int"


@pytest.fixture(scope="module")
def wanted() -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def docs(spark):
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no identifier", None, None, None), rows[0]], SCHEMA)


def test_pieces_join_to_the_text():
    text = "many short words " * 20_000
    assert "".join(safe_pieces(text, 1000)) == text and len(safe_pieces(text, 1000)) > 300


def test_cuts_in_any_script_keep_the_ids():
    """Random texts, cut as often as possible, have the ids of the whole text."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(8)
    scripts = ["天地人日本語。，、！", "のカタがabc 。；1", "Привет мир, да 7's", "한국어 사람。 ？x", "नमस्ते दुनिया ।", "مرحبا عالم، 5", "é\u3000\xa0 \n。a'"]
    for alphabet in scripts * 20:
        text = "".join(draw.choices(alphabet, k=400))
        pieces = safe_pieces(text, 3)
        assert "".join(pieces) == text and len(pieces) > 1
        ids = [i for piece in pieces for i in library.encode(piece, add_special_tokens=False).ids]
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, safe_pieces("天地人。日本語，" * 50_000))) < 70_000


def test_texts_without_gaps_are_split_without_looking_ahead(monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours, draw = encoder("byte_bpe_50k"), random.Random(3)
    parts = ["a", "It's", "'s", "n't", "12", "3.5", "né", "!?", "\n", "\t", "\r", "Word"]
    texts = [" ".join(draw.choices(parts, k=12)) for _ in range(300)] + ["".join(draw.choices(parts, k=12)) for _ in range(300)]
    for text in texts:
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(ours, "_fast", None)
    assert ours.encode("It's one\ntext").tolist() == library.encode("It's one\ntext").ids


def test_ids_are_the_librarys(wanted):
    encode = encoder("byte_bpe_50k").encode
    assert [encode(text).tolist() for text in TEXTS] == wanted


def test_counts(spark, wanted):
    found = count_tokens(docs(spark)).collect()
    assert len(found) == len(TEXTS) + 2
    by_id = {row.doc_id: row for row in found}
    for i, ids in enumerate(wanted):
        size = len((TEXTS[i] or "").encode())
        assert by_id[i][1:] == (size, len(ids), len(ids) > 512)
    assert count_tokens(docs(spark).limit(0)).count() == 0


def test_packed_pieces_give_back_every_text(spark, wanted):
    found = pack_documents(docs(spark).repartition(3), length=100).collect()
    found.sort(key=lambda row: (row.sequence_id, row.offset))
    place = 0
    for row in found:
        assert row.sequence_id * 100 + row.offset == place and row.offset + row.length <= 100
        place += row.length
    total = sum(len(ids) + 1 for ids in wanted)
    assert place > total
    for i, ids in list(enumerate(wanted))[1:]:
        stream = np.array([*ids, 0], "<u4")
        pieces = sorted((row for row in found if row.doc_id == i), key=lambda row: row.start)
        assert sum(row.length for row in pieces) == len(stream) == pieces[0].doc_tokens
        for row in pieces:
            assert row.ids_crc32 == zlib.crc32(stream[row.start : row.start + row.length].tobytes())
    assert pack_documents(docs(spark).limit(0)).count() == 0


def test_long_words_are_those_between_spaces():
    for length in (LONG_WORD, LONG_WORD + 1):
        word = "a" * length
        for text in (word, f"b {word}", f"{word} b", f"{'b ' * 700}{word} {'b' * 900}"):
            assert has_long_word(text) == (length > LONG_WORD)
    assert not has_long_word("")
