"""Trained models on held-out rows, vectors against brute force, and pages with known articles."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa

from starmart.llm import attention_model, lm_scoring
from starmart.llm.attention_model import (
    PRIOR,
    SHAPES,
    STEP,
    WINDOW,
    Counts,
    first_weights,
    score_texts,
    train,
    unpack,
    windows,
)
from starmart.llm.embedding_dedup import near_duplicate_vectors
from starmart.llm.html_text import extract_main_text
from starmart.llm.lm_scoring import score_likelihood, split_words, words_of
from starmart.llm.quality import keep_good_documents, score_documents


def quality_tables(spark, count=400):
    draw, rows = random.Random(1), []
    for i in range(count):
        text = " ".join(draw.choices(["alpha", "beta", "gamma", "delta", "of", "the"], k=30))
        rows.append((i, text if i % 2 else text.upper().replace(" ", "!! "), "x", 0.5))
    rows += [(9000, None, None, None), (9001, "", None, None), (None, "the " * 40_000, None, None)]
    labels = [(i, i % 2, 0) for i in range(count)] + [(9000, None, None), (9999, 1, 1), (None, 1, 1)]
    return (
        spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, label string, score double"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality_of_held_out_documents(spark):
    docs, labels = quality_tables(spark)
    found = score_documents(docs, labels).collect()
    assert len(found) == 404 and all(0 <= row.score <= 1 for row in found)
    held = [row for row in found if row.held_out and row.doc_id < 9000]
    assert len(held) > 50 and all(row.predicted == row.doc_id % 2 for row in held)
    kept = keep_good_documents(docs, labels)
    assert kept.schema == docs.schema and kept.filter("doc_id < 9000").count() == 200
    assert score_documents(docs.limit(0), labels).count() == 0
    assert {row.predicted for row in score_documents(docs, labels.limit(0)).collect()} == {1}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((60, 16))
    near = base[:20].repeat(12, axis=0) + draw.normal(0, 0.22, (240, 16))
    vectors = np.concatenate([base, near, base[:1].repeat(30, axis=0)]).astype(np.float32)
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    rows += [(900, None, ""), (901, [0.0] * 16, ""), (902, [math.nan] * 16, ""), (903, [None] * 16, "")]
    rows += [(904, [], ""), (905, [1.0], ""), (None, vectors[0].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")
    found = {row.vec_id: row for row in near_duplicate_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    while (reach @ reach != reach).any():
        reach = reach @ reach
    for i in range(len(vectors)):
        assert found[i].n_links == linked[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(reach[i])[0]
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904, 905))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_windows_score_every_place_once():
    lengths = np.array([1, WINDOW, WINDOW + 1, 500, 7])
    begins, used, first = windows(lengths)
    places = [b + p for b, u, f in zip(begins, used, first, strict=True) for p in range(f, u)]
    assert sorted(places) == list(range(lengths.sum()))


def attention_counts() -> tuple[Counts, np.ndarray]:
    ids = np.random.default_rng(0).integers(0, 9, 6000)
    ids[3::4] = ids[::4][: len(ids[3::4])]
    pairs, times = np.unique(np.roll(ids, 1) * 10 + ids, return_counts=True)
    return Counts.from_pairs(pairs // 10, pairs % 10, times, np.bincount(ids, minlength=10)), ids


def test_training_learns_what_pairs_cannot_tell():
    counts, ids = attention_counts()
    weights = first_weights()
    assert len(weights) == sum(a * b for a, b in SHAPES.values())
    before = score_texts(unpack(weights), counts, [ids[:4000]], 9)[0]
    at = np.arange(0, 5900, 4)[:, None] + np.arange(WINDOW)
    for _ in range(8):
        weights = train(weights, counts, ids[at - 1], ids[at], 0.02)
    assert score_texts(unpack(weights), counts, [ids[:4000]], 9)[0] > before + 100


def plain_log_score(weights: dict, counts: Counts, ids: list[int], end: int) -> float:
    """The text's log10 probability, one place and one past place at a time."""
    after, before, total = [*ids, end], [end, *ids], 0.0
    classes = [int(counts.class_of[i]) for i in before]
    for i, wanted in enumerate(after):
        number = 0 if i < WINDOW else (i - WINDOW) // STEP + 1
        begin = number * STEP
        inputs = [weights["embed"][classes[j]] + weights["place"][j - begin] for j in range(begin, i + 1)]
        minds = [math.exp(inputs[-1] @ weights["match"] @ past) for past in inputs]
        head = sum(m * past for m, past in zip(minds, inputs, strict=True)) / sum(minds)
        row = counts.row_of[before[i]]
        chances = np.exp(head @ weights["out"] + counts.guess[row])
        own = counts.class_of[wanted]
        times = {int(k): float(n) for k, n in zip(counts.pairs, counts.pair_counts, strict=True)}
        seen = times.get(int(row) * len(counts.share) + wanted, 0.0)
        share = (seen + PRIOR * counts.share[wanted]) / (counts.in_class[row, own] + PRIOR)
        total += math.log10(chances[own] / chances.sum() * share)
    return total


def test_scores_match_plain_attention():
    counts, ids = attention_counts()
    weights = unpack(np.random.default_rng(5).normal(0, 0.4, len(first_weights())).astype(np.float32))
    texts = [ids[:n] for n in (0, 1, WINDOW - 1, WINDOW, WINDOW + STEP, 150)]
    for text, score in zip(texts, score_texts(weights, counts, texts, 9), strict=True):
        assert math.isclose(score, plain_log_score(weights, counts, text.tolist(), 9), rel_tol=1e-4)


def test_a_step_goes_down_the_slope():
    """The first step of training moves each weight by the rate, against the sign of its slope."""
    counts, ids = attention_counts()
    start = np.random.default_rng(6).normal(0, 0.4, len(first_weights())).astype(np.float32)
    text, draw = ids[: WINDOW - 1], np.random.default_rng(7)
    inputs, targets = np.array([[9, *text]]), np.array([[*text, 9]])
    step = train(start, counts, inputs, targets, 1e-3) - start
    for _ in range(20):
        way = draw.normal(0, 1e-3, len(start)).astype(np.float32) * (np.abs(step) > 5e-4)
        way = np.abs(way) * np.sign(step)
        ahead, behind = (score_texts(unpack(start + d), counts, [text], 9)[0] for d in (way, -way))
        assert ahead > behind


def test_portions_of_windows_use_the_same_memory():
    attention = attention_model._Attention(4)
    attention.use(unpack(first_weights()))
    first = attention.attend(np.zeros((4, WINDOW), int))
    again = attention.attend(np.ones((3, WINDOW), int))
    assert all(np.shares_memory(first[i], again[i]) for i in (0, 1, 2, 3, 5))


def test_pairs_that_share_a_slot_are_told_apart():
    draw = np.random.default_rng(1)
    keys = np.unique(draw.integers(0, 300 * 300, 20_000))
    first, second, count = keys // 300, keys % 300, draw.integers(1, 99, len(keys))
    counts = Counts.from_pairs(first, second, count, np.bincount(second, count, 300))
    assert len(np.unique(counts.slots)) < len(keys)
    table = np.zeros(300 * 300)
    table[keys] = count
    every = np.arange(300 * 300)
    assert (counts.times(every // 300, every % 300) == table).all()


def test_huge_scores_of_the_past_do_not_overflow():
    counts, ids = attention_counts()
    weights = {name: part * 100 for name, part in unpack(first_weights()).items()}
    assert np.isfinite(score_texts(weights, counts, [ids[:500]], 9)).all()


def test_every_place_is_trained_on():
    texts = [list(range(length)) for length in (0, 3, WINDOW, 200)]
    ids = pa.array([np.array(text, "<i4").tobytes() for text in texts], pa.binary())
    seen = Counter()
    for number in range(len(lm_scoring.RATES)):
        inputs, targets = lm_scoring.training_windows(np.arange(4), ids, number, 999)
        used = targets >= 0
        seen.update(zip(inputs[used].tolist(), targets[used].tolist(), strict=True))
    pairs = {pair for text in texts for pair in zip([999, *text], [*text, 999], strict=True)}
    assert set(seen) == pairs


def test_short_texts_train_the_layer():
    counts, ids = attention_counts()
    inputs, targets = ids[:640].reshape(20, WINDOW), ids[1:641].reshape(20, WINDOW).copy()
    targets[:, 5:] = -1
    weights = train(first_weights(), counts, inputs, targets, 0.02)
    assert unpack(weights)["out"].any()
    changed = inputs.copy()
    changed[:, 5:] = 0
    assert np.allclose(weights, train(first_weights(), counts, changed, targets, 0.02), atol=1e-5)


def test_probabilities_of_the_next_id_sum_to_one():
    """The chance of each id after a text is that of the longer text without its end."""
    counts, _ = attention_counts()
    weights = unpack(np.random.default_rng(2).normal(0, 0.3, len(first_weights())).astype(np.float32))

    def chance(ids: list[int], end: int) -> float:
        # The id before a text is also the end, so only texts of equal ends compare.
        return 10 ** score_texts(weights, counts, [np.array(ids, int)], end)[0]

    text = 10 ** score_texts(weights, counts, [np.array([3, 4])], 9)[0]
    longer = sum(chance([3, 4, i], 9) for i in range(9))
    assert 0 < text + longer < chance_of_start(weights, counts)


def chance_of_start(weights, counts) -> float:
    """The most that all texts which start with the ids 3 and 4 can share."""
    shares = [10 ** score_texts(weights, counts, [np.array([i])], 9)[0] for i in range(9)]
    return 1 - sum(shares) - 10 ** score_texts(weights, counts, [np.zeros(0, int)], 9)[0]


def test_words_of_many_texts_are_those_of_each():
    texts = ["The cat\x0bSAT\n", "", " \t ", " É\x85é\x1cX\u2003y  z ", "end"]
    words, of = words_of(pa.array(texts))
    assert [(i, word) for i, text in enumerate(texts) for word in split_words(text)] == list(zip(of, words.to_pylist(), strict=True))


def test_word_model_matches_its_formula(spark):
    texts = ["The cat sat", "the CAT\x0bsat É é", None, "", "unseen words only", "the " * 3000]
    rows = [(i, text, "x") for i, text in enumerate(texts * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = score_likelihood(table).collect()
    counts = Counter()
    for row in found:
        if not row.held_out:
            counts.update([*split_words(rows[row.doc_id][1] or ""), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in found:
        words = [*split_words(rows[row.doc_id][1] or ""), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.train_tokens == total and math.isfinite(row.score) and row.score < 0
    assert {row.held_out for row in found} == {True, False}
    assert score_likelihood(table.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_pairs_a_task_holds(spark, monkeypatch):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("red green blue some many other words".split(), k=40)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {row.doc_id: row.score for row in score_likelihood(table).collect()}
    for most in (0, 20):
        monkeypatch.setattr(lm_scoring, "FREQUENT_PAIRS", most)
        for row in score_likelihood(table).collect():
            assert math.isclose(row.score, whole[row.doc_id], rel_tol=1e-4)


# A page made up for the test; its article and the text around it are known.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="page"><div class="story"><h2>Title {n}</h2><script>var x="</p>";</script>
<p>First &amp; <b>bold{n}</b>  text<br>goes on</p><p>Second {n} &lt;tag&gt;
<p>Read this every day</div><div class="story-comments comments"><p>Reader {n}</p></div></div>
<form><p>Sign up</p></form><footer>&copy; {n}</footer></body></html>"""


def test_article_of_pages(spark):
    rows = [(i, f"https://one.example/{i}", PAGE.format(n=i), "x") for i in range(12)]
    rows += [(90, None, None, ""), (91, "no url", "", ""), (92, "https://b.example", "plain <b>text", "")]
    rows += [(93, "https://c.example", "<p>cut off in a <a href='x", ""), (None, None, "<p>a<p>b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {row.page_id: row for row in extract_main_text(pages).collect()}
    for i in range(12):
        assert found[i].text == f"Title {i}\nFirst & bold{i} text goes on\nSecond {i} <tag>"
        assert found[i].n_chars == len(found[i].text)
    assert (found[90].text, found[91].text, found[92].text) == ("", "", "plain text")
    assert found[93].text.startswith("cut off in a") and found[None].text == "a\nb"
    assert extract_main_text(pages.limit(0)).count() == 0


def main_texts(spark, sources: list[str]) -> list[str]:
    rows = [(i, f"https://one.example/{i}", source) for i, source in enumerate(sources)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


def test_copies_and_shared_paragraphs_stay(spark):
    copy = "<body><div><p>Only story</p><p>Its end</p></div><script>session={n}</script>"
    assert set(main_texts(spark, [copy.format(n=n) for n in range(20)])) == {"Only story\nIts end"}
    shared = "<body><p>Slogan</p><article><p>News {n}</p><p>By our staff</p></article>"
    found = main_texts(spark, [shared.format(n=n) for n in range(20)])
    assert found == [f"News {n}\nBy our staff" for n in range(20)]


def test_names_leave_out_nothing_of_an_article(spark):
    page = """<body><div class="layout has-sidebar"><article><h2 id="search">How to search {n}</h2>
    <section id="related-work"><p>Earlier work {n}</p></section></article>
    <div class="sidebar"><p>Weather {n}</p></div></div>"""
    found = main_texts(spark, [page.format(n=n) for n in range(12)])
    assert found == [f"How to search {n}\nEarlier work {n}" for n in range(12)]


def test_lead_beside_the_story_stays(spark):
    page = """<body><div class="top"><p>Slogan</p></div><div class="page"><div class="lead"><p>Lead {n}</p>
    </div><div class="story"><p>The story {n} is longer than its lead</p></div></div>"""
    found = main_texts(spark, [page.format(n=n) for n in range(12)])
    assert found == [f"Lead {n}\nThe story {n} is longer than its lead" for n in range(12)]


def test_inserts_in_an_article_are_left_out(spark):
    page = """<body><article><h1 class="share">Share prices {n}</h1><p class="ad">Ad hoc {n}</p><div class="ad">Buy now</div>
    <section class="related-work"><p>Earlier work {n}</p></section><section id="comments"><p>On comments {n}</p></section>
    <div class="share-buttons box"><ul><li>Share this</li></ul></div><p>The end {n}</p>
    <section class="comments"><h2>Comments</h2><div><p>Reader {n}</p></div></section></article>"""
    kept = "Share prices {n}\nAd hoc {n}\nEarlier work {n}\nOn comments {n}\nThe end {n}"
    assert main_texts(spark, [page.format(n=n) for n in range(3)]) == [kept.format(n=n) for n in range(3)]


@pytest.mark.parametrize("pages", [2, 3, 9, 10])
def test_repeated_texts_are_left_out_on_hosts_of_any_size(spark, pages):
    page = """<body><div class="page"><p>Read this every day</p><p>Story {n}</p><p>It ends {n}</p>
    <p>All rights reserved</p></div>"""
    assert main_texts(spark, [page.format(n=n) for n in range(pages)]) == [f"Story {n}\nIt ends {n}" for n in range(pages)]


def test_counting_subword_pairs_takes_little_more_memory_than_the_ids():
    ids = np.random.default_rng(0).integers(0, 300, (4000, 1000), np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in ids], pa.binary())], ["ids"])
    tracemalloc.start()
    (found,) = lm_scoring._pair_rows(1000, 999)([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * ids.nbytes
    after = np.pad(ids, ((0, 0), (0, 1)), constant_values=999).ravel().astype(np.int64)
    pairs, times = np.unique(np.roll(after, 1) * 1000 + after, return_counts=True)
    assert found["pair"].to_pylist() == pairs.tolist()
    assert found["times"].to_pylist() == times.tolist()
