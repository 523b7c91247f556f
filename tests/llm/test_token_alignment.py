"""Aligned tokens against the two libraries and a plain walk over their tokens."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.token_alignment import PieceEncoder, PlainEncoder, align_tokens, link_counts, with_link_statistics

# Texts made up for the tests.
TEXTS = [
    "It's a dog's 'story'.  Two  spaces,\ttabs and\n\nlines \n here ",
    "plain <|endoftext|> and <s> text </s>",
    "日本語 mixed with Latin and é ü ½ 𝕏",
    "a mark▁that one side can't spell back",
    "long words and  gaps é " * 8_000,
    "the cat sat on the mat",
    "the cat sat on the mat",
    "",
    None,
]
SCHEMA = "doc_id long, text string, n_a int, groups string"


def walked(text, libraries, spelled):
    """Numbers of tokens, groups and links of one text, a token at a time."""
    if not text:
        return 0, 0, "", []
    a = libraries[0].encode(f" {text}", add_special_tokens=False).ids
    b = libraries[1].encode(text)
    if any(b"".join(s[i] for i in ids) != f" {text}".encode() for s, ids in zip(spelled, (a, b), strict=True)):
        return 0, 0, "", []
    groups, links, sides, ends, places = [], [], ([], []), [0, 0], [0, 0]
    while places[0] < len(a) or places[1] < len(b):
        side = int(ends[0] > ends[1])
        token = (a, b)[side][places[side]]
        sides[side].append(token)
        ends[side] += len(spelled[side][token])
        places[side] += 1
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(map(str, s)) for s in sides))
            links.append((sides[0][-1], sides[1][-1]))
            sides = ([], [])
    return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def wanted():
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = PlainEncoder("byte_bpe_50k").token_bytes, PieceEncoder("piece_bpe_32k").token_bytes
    return [walked(text, (library, pieces), spelled) for text in TEXTS]


def test_groups_and_statistics_equal_a_walk_over_the_tokens(spark, wanted):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(None, "cat", None, None)], SCHEMA)
    aligned = align_tokens(docs).cache()
    counts = Counter(link for *_, links in wanted for link in links)
    rows = {r.doc_id: r for r in with_link_statistics(aligned.where("doc_id IS NOT NULL")).collect()}
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        row = rows[i]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
    found = {(r.a_id, r.b_id): r.links for r in link_counts(aligned.where("doc_id IS NOT NULL")).collect()}
    assert found == counts
    assert aligned.where("doc_id IS NULL").first().n_a == 1


def test_no_rows_and_no_tokens(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert with_link_statistics(align_tokens(empty)).count() == 0
    blank = with_link_statistics(align_tokens(spark.createDataFrame([(1, None, 1, "")], SCHEMA))).first()
    assert (blank.n_a, blank.n_b, blank.groups, blank.n_best, blank.count_sum) == (0, 0, "", 0, 0)
