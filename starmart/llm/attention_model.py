"""A small causal self-attention language model over subword ids, in numpy.

A subword's probability is that of its class, given the text before it, times its own share of the
class after the subword before it. Counted pairs of subwords give the second factor and a first guess
of the first; one attention layer over the classes of the last subwords corrects that guess.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 64
SINGLE = 40
WIDTH = 12
WINDOW = 32
# A window's first places only give context, except in a text's first window.
CONTEXT = 6
STEP = WINDOW - CONTEXT
BATCH = 32
# So many imagined uses of a class after each subword are shared out by its subwords' frequencies.
PRIOR = 2
# Windows scored at a time.
TOGETHER = 128


@dataclass
class Counts:
    """What the attention layer builds on, from counted pairs of subwords."""

    row_of: np.ndarray  # per subword id its row in the tables below; unseen ones share the last row
    class_of: np.ndarray  # per subword id
    share: np.ndarray  # per subword id its share of its class
    pairs: np.ndarray  # sorted keys row * vocabulary + next id
    pair_counts: np.ndarray
    slots: np.ndarray  # per hash of a key the place of one such key in ``pairs``
    in_class: np.ndarray  # row x class: how often the class follows
    guess: np.ndarray  # row x class: natural logarithm of the class's probability

    @classmethod
    def from_pairs(cls, first, second, count, single_counts: np.ndarray) -> Counts:
        """``count[i]`` is how often ``second[i]`` follows ``first[i]``; ``single_counts`` is by id."""
        class_of = classes(first, second, count, single_counts)
        return cls.from_totals(
            class_of, single_counts, (first, class_of[second], count), (first, second, count)
        )

    @classmethod
    def from_totals(cls, class_of, single_counts: np.ndarray, totals, pairs) -> Counts:
        """``totals`` are ids, classes after them and how often, over all pairs.

        ``pairs`` are ids, the ids after them and how often; some may be left out, for whose counts
        ``rare_pairs`` then asks.
        """
        size = len(single_counts)
        row_of = _rows(single_counts)
        smoothed = single_counts + 0.5
        class_total = np.bincount(class_of, smoothed, CLASSES)
        in_class = np.zeros((row_of.max(initial=0) + 2, CLASSES), np.float32)
        np.add.at(in_class, (row_of[totals[0]], totals[1]), totals[2])
        overall = (class_total + 0.5) / (class_total + 0.5).sum()
        guess = in_class + 5 * overall
        guess = np.log(guess / guess.sum(axis=1, keepdims=True)).astype(np.float32)
        first, second, count = pairs
        keys = row_of[first].astype(np.int64) * size + second
        order = np.argsort(keys)
        keys = keys[order]
        share = (smoothed / class_total[class_of]).astype(np.float32)
        slots = np.zeros(1 << (2 * len(keys)).bit_length(), np.int32)
        slots[_hashes(keys, len(slots))] = np.arange(len(keys))
        return cls(
            row_of, class_of, share, keys, count[order].astype(np.float32), slots, in_class, guess
        )

    def times(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """How often each id follows the id ``before``, 0 for pairs that are not held."""
        if not len(self.pairs):
            return np.zeros(len(ids), np.float32)
        keys = self.row_of[before].astype(np.int64) * len(self.share) + ids
        at = self.slots[_hashes(keys, len(self.slots))]
        # Keys that share a slot with another, and those that are not held, are searched for.
        others = np.flatnonzero(self.pairs[at] != keys)
        at[others] = np.minimum(np.searchsorted(self.pairs, keys[others]), len(self.pairs) - 1)
        found = self.pair_counts[at]
        found[others[self.pairs[at[others]] != keys[others]]] = 0
        return found

    def log_share(self, before: np.ndarray, ids: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Logarithm of the share that each id has in its class after the id ``before``."""
        in_class = self.in_class[self.row_of[before], self.class_of[ids]]
        return np.log((found + PRIOR * self.share[ids]) / (in_class + PRIOR))


def _hashes(keys: np.ndarray, size: int) -> np.ndarray:
    """A number below ``size``, a power of two, for each key."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _rows(single_counts: np.ndarray) -> np.ndarray:
    """Rows of the ids seen, in order; all others share the row after them."""
    seen = np.flatnonzero(single_counts)
    row_of = np.full(len(single_counts), len(seen), np.int32)
    row_of[seen] = np.arange(len(seen))
    return row_of


def most_frequent(single_counts: np.ndarray) -> np.ndarray:
    """The ids that are classes of their own."""
    return np.argsort(-single_counts, kind="stable")[:SINGLE]


def classes(first, second, count, single_counts) -> np.ndarray:
    """The most frequent subwords are classes of their own; the rest join those used like them.

    Only pairs with one of the most frequent subwords matter.
    """
    row_of = _rows(single_counts)
    ranked = np.argsort(-single_counts, kind="stable")
    class_of = np.full(len(single_counts), CLASSES - 1, np.int32)
    class_of[ranked[:SINGLE]] = np.arange(min(SINGLE, len(ranked)))
    rest = ranked[SINGLE:][single_counts[ranked[SINGLE:]] > 0]
    groups = CLASSES - SINGLE - 1
    if len(rest) <= groups:
        class_of[rest] = SINGLE + np.arange(len(rest))
        return class_of
    use = np.zeros((row_of.max() + 2, 2 * SINGLE), np.float32)
    for a, b, side in ((first, second, 0), (second, first, SINGLE)):
        common = class_of[b] < SINGLE
        np.add.at(use, (row_of[a[common]], class_of[b[common]] + side), count[common])
    use = np.sqrt(use[row_of[rest]])
    use /= np.linalg.norm(use, axis=1, keepdims=True) + 1e-6
    centres = use[:groups].copy()
    for _ in range(10):
        nearest = np.argmax(use @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, use * np.sqrt(single_counts[rest])[:, None])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-6), centres)
    class_of[rest] = SINGLE + nearest
    return class_of


# A query times a key, and a value times the output, are one matrix each: the head is as wide as its input.
SHAPES = {
    "embed": (CLASSES, WIDTH),
    "place": (WINDOW, WIDTH),
    "match": (WIDTH, WIDTH),
    "out": (WIDTH, CLASSES),
}
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))
# Scores of the past are kept below this, so that no exponential overflows.
STEEPEST = 60


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The layer's matrices as views of one vector."""
    found, start = {}, 0
    for name, shape in SHAPES.items():
        found[name] = flat[start : start + shape[0] * shape[1]].reshape(shape)
        start += shape[0] * shape[1]
    return found


def first_weights(seed: int = 3) -> np.ndarray:
    """Random weights whose output is zero, so an untrained layer keeps the counted guess."""
    size = sum(a * b for a, b in SHAPES.values())
    flat = np.random.default_rng(seed).normal(0, 0.3, size).astype(np.float32)
    weights = unpack(flat)
    weights["out"][:] = 0
    return flat


class _Attention:
    """The layer's weights, and its arrays for up to ``most`` windows, which are used again: new memory
    costs more than the arithmetic.

    Each input has a 1 after its ``WIDTH`` numbers. What a place takes from the past then ends with the
    sum of its weights, by which the rest is divided. All products are taken a window at a time: larger
    ones make BLAS start threads, which cost more.
    """

    def __init__(self, most: int) -> None:
        wide = WIDTH + 1
        shapes = (WINDOW, wide), (wide, WINDOW), (WINDOW, wide), (WINDOW, WINDOW), (WINDOW, wide)
        self.arrays = [np.empty((most, *shape), np.float32) for shape in shapes]
        self.embed, self.place = np.ones((CLASSES, wide), np.float32), np.zeros((WINDOW, wide), np.float32)
        self.match, self.out = np.zeros((wide, wide), np.float32), np.zeros((wide, CLASSES), np.float32)

    def use(self, weights: dict) -> None:
        self.embed[:, :WIDTH], self.place[:, :WIDTH] = weights["embed"], weights["place"]
        self.match[:WIDTH, :WIDTH], self.out[:WIDTH] = weights["match"], weights["out"]

    def attend(self, classes: np.ndarray):
        """Per window the inputs, also transposed, what they look for, how much each place minds each past
        one, the sums' inverses, and the heads. The next call writes over them."""
        x, across, sought, past, heads = (array[: len(classes)] for array in self.arrays)
        np.take(self.embed, classes, axis=0, out=x, mode="clip")
        x += self.place
        # BLAS multiplies by a copy several times faster than by a transposed view.
        across[:] = x.transpose(0, 2, 1)
        np.matmul(x, self.match, out=sought)
        np.matmul(sought, across, out=past)
        if past.max(initial=0) > STEEPEST:
            np.minimum(past, STEEPEST, out=past)
        np.exp(past, out=past)
        past *= _PAST
        np.matmul(past, x, out=heads)
        inverse = 1 / (heads[..., WIDTH:] + np.float32(1e-30))
        heads *= inverse
        return x, across, sought, past, inverse, heads


def windows(lengths: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts laid end to end, one each ``step`` ids: start, places in use, and the first
    place that no earlier window has."""
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    of = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = (np.cumsum(lengths) - lengths)[of] + number * step
    used = np.minimum(WINDOW, lengths[of] - number * step)
    return begins, used, np.where(number > 0, WINDOW - step, 0)


def rare_pairs(of: np.ndarray, before: np.ndarray, ids: np.ndarray, size: int, texts: int):
    """Distinct pairs (before * size + id) per text, how often each occurs, and where texts start."""
    keys, times = np.unique((of * size + before) * size + ids, return_counts=True)
    return keys % size**2, times, np.searchsorted(keys // size**2, np.arange(texts + 1))


def score_texts(weights: dict, counts: Counts, texts: list[np.ndarray], end: int) -> np.ndarray:
    """Log10 probability of each text's ids and the end after them; every id is scored once."""
    return score_and_rare(weights, counts, texts, end)[0]


def score_and_rare(weights: dict, counts: Counts, texts: list[np.ndarray], end: int):
    """The scores with pairs that ``counts`` doesn't hold taken as unseen, and those pairs."""
    lengths = np.array([len(text) + 1 for text in texts])
    last = np.cumsum(lengths) - 1
    ids = np.concatenate([part for text in texts for part in (text, [end])]).astype(np.int64)
    before = np.roll(ids, 1)
    before[0] = end
    classes, before_classes = counts.class_of[ids], counts.class_of[before]
    rows = counts.row_of[before]
    found = counts.times(before, ids)
    logs = counts.log_share(before, ids, found).astype(np.float64)
    missing = np.flatnonzero(found == 0)
    of = np.searchsorted(last, missing)
    rare = rare_pairs(of, before[missing], ids[missing], len(counts.share), len(texts))
    begins, used, first = windows(lengths)
    places, ones = np.arange(WINDOW), np.ones((CLASSES, 1), np.float32)
    # Products are taken a window at a time, since BLAS spends more on threads than on larger ones,
    # and the large arrays are used again, since new memory costs more than the arithmetic.
    attention = _Attention(TOGETHER)
    attention.use(weights)
    held = np.zeros((TOGETHER, WINDOW, WIDTH + 1), np.float32)
    row_starts = np.arange(TOGETHER * WINDOW) * CLASSES
    own, total = np.empty((2, len(ids)), np.float32)
    logits = np.zeros((TOGETHER, WINDOW, CLASSES), np.float32)
    guesses = np.zeros((TOGETHER * WINDOW, CLASSES), np.float32)
    done = 0
    for start in range(0, len(begins), TOGETHER):
        part = slice(start, start + TOGETHER)
        at = np.minimum(begins[part, None] + places, len(ids) - 1)
        heads = attention.attend(before_classes[at])[-1].reshape(-1, WIDTH + 1)
        # The places that are scored follow one another, from window to window and text to text.
        scored = np.flatnonzero((places >= first[part, None]) & (places < used[part, None]))
        size = len(scored)
        here = slice(done, done + size)
        done += size
        np.take(heads, scored, axis=0, out=held.reshape(-1, WIDTH + 1)[:size], mode="clip")
        np.matmul(held, attention.out, out=logits)
        by_id = logits.reshape(-1, CLASSES)[:size]
        by_id += np.take(counts.guess, rows[here], axis=0, out=guesses[:size], mode="clip")
        own[here] = logits.reshape(-1)[row_starts[:size] + classes[here]]
        np.exp(by_id, out=by_id)
        total[here] = (logits @ ones).reshape(-1)[:size]
    logs += own - np.log(total)
    sums = np.concatenate([[0.0], np.cumsum(logs)])
    return (sums[last + 1] - sums[last + 1 - lengths]) / np.log(10), rare


class Learner:
    """Adam over windows that come in portions."""

    def __init__(self, flat: np.ndarray, rate: float) -> None:
        self.flat, self.rate, self.steps = flat.copy(), rate, 0
        self.mean, self.spread = np.zeros_like(flat), np.zeros_like(flat)

    def learn(self, counts: Counts, inputs: np.ndarray, targets: np.ndarray) -> None:
        """One pass over windows of ids (``inputs``) and the ids after them, negative past a text's end."""
        flat, mean, spread = self.flat, self.mean, self.spread
        weights = unpack(flat)
        attention = _Attention(BATCH)
        held, guesses = np.empty((2, BATCH, WINDOW, CLASSES), np.float32)
        slopes = np.empty((BATCH, WINDOW, WINDOW), np.float32)
        one_of, ones = np.eye(CLASSES, dtype=np.float32), np.ones((CLASSES, 1), np.float32)
        row_starts = np.arange(BATCH * WINDOW) * CLASSES
        for start in range(0, len(inputs), BATCH):
            self.steps += 1
            before, after = inputs[start : start + BATCH], targets[start : start + BATCH]
            classes = counts.class_of[before]
            attention.use(weights)
            x, across, sought, past, inverse, heads = attention.attend(classes)
            p = np.matmul(heads, attention.out, out=held[: len(before)])
            rows = counts.row_of[before]
            p += np.take(counts.guess, rows, axis=0, out=guesses[: len(p)], mode="clip")
            np.exp(p, out=p)
            # Times ``scale``, these are the classes' probabilities, less one for the class that came.
            total = p @ ones
            p.reshape(-1)[row_starts[: after.size] + counts.class_of[after.ravel()]] -= total.ravel()
            used = after >= 0
            scale = used[..., None] / (total * np.float32(np.count_nonzero(used)))
            change = np.empty_like(flat)
            g = unpack(change)
            g["out"][:] = ((heads * scale).reshape(-1, WIDTH + 1).T @ p.reshape(-1, CLASSES))[:WIDTH]
            d_heads = p @ attention.out.T.copy()
            d_heads *= inverse * scale
            # Minding one place more means minding all others less.
            d_heads[..., WIDTH:] = (d_heads * heads) @ -ones[: WIDTH + 1]
            d_past = np.matmul(d_heads, across, out=slopes[: len(before)])
            d_past *= past
            d_sought = d_past @ x
            d_x = d_past.transpose(0, 2, 1) @ sought
            d_x += past.transpose(0, 2, 1) @ d_heads
            d_x += d_sought @ attention.match.T.copy()
            by_place = d_x.reshape(-1, WIDTH + 1)
            g["match"][:] = (x.reshape(-1, WIDTH + 1).T @ d_sought.reshape(-1, WIDTH + 1))[:WIDTH, :WIDTH]
            chosen = np.take(one_of, classes, axis=0, out=guesses[: len(p)], mode="clip")
            g["embed"].T[:] = (by_place.T @ chosen.reshape(-1, CLASSES))[:WIDTH]
            g["place"][:] = d_x.sum(axis=0)[:, :WIDTH]
            mean += 0.1 * (change - mean)
            spread += 0.01 * (change * change - spread)
            step = mean / (1 - 0.9**self.steps)
            flat -= self.rate * step / (np.sqrt(spread / (1 - 0.99**self.steps)) + 1e-8)


def train(flat, counts: Counts, inputs: np.ndarray, targets: np.ndarray, rate: float) -> np.ndarray:
    """The weights after one pass over the windows."""
    learner = Learner(flat, rate)
    learner.learn(counts, inputs, targets)
    return learner.flat
