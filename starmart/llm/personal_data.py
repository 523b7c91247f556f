"""Personal data in whole texts: fixed formats first, then what stands where those usually stand.

E-mail and IP addresses, card and phone numbers in their usual formats are found by fixed rules. They
are seeds: the words around them are patterns, such as ``call me at _``. Spark counts which mentions
each pattern surrounds in the whole corpus. Patterns that nearly always surround one kind of seed are
trusted, and mentions in other formats that they surround become identifiers of that kind, which in
turn speak for further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.storage import materialize, text_or_empty
from starmart.llm.subwords import byte_batches
from starmart.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_NUMBERS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser formats, which count only where a trusted pattern surrounds them.
_AT = re.compile(r" ?[\[({] ?at ?[\])}] ?|@", re.IGNORECASE)
_NAME_BEFORE = re.compile(r"[\w.%+-]+\Z")
_HOST_AFTER = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[({] ?dot ?[\])}] ?)[\w-]{1,63})*", re.IGNORECASE)
_HEX_GROUPS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_NUMBER = re.compile(r"(?<!\w)[+(]?[0-9](?:[ ()./-]{0,3}+[0-9])++(?!\w)")
_WORD = re.compile(r"\w+|[^\w\s]")
_CONTEXT = 80

_SPAN = "struct<start int, kind int, end int>"
_MENTION = "struct<start int, end int, value string, kind int, kinds array<int>, patterns array<string>>"


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address with the whole run of characters before its @ that no earlier address has taken."""
    taken = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > taken and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield start, taken


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """The (start, kind, end) of all personal data in its usual formats, in order."""
    spans = [(start, EMAIL, end) for start, end in _emails(text)]
    spans += [(m.start(), IP, m.end()) for m in _FOUR_NUMBERS.finditer(text) if all(map(_is_byte, m.groups()))]
    for pattern, kind, least, most in ((_DIGIT_GROUPS, CARD, 12, 19), (_PLUS_NUMBER, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == PHONE or _passes_luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def _loose_formats(text: str) -> Iterator[tuple[int, int, list[int]]]:
    """The (start, end, kinds that it may be) of what looks like an identifier."""
    for at in _AT.finditer(text):
        name = _NAME_BEFORE.search(text[max(0, at.start() - 64) : at.start()])
        host = _HOST_AFTER.match(text, at.end())
        if name and host:
            yield at.start() - len(name[0]), host.end(), [EMAIL]
    for m in _HEX_GROUPS.finditer(text):
        yield m.start(), m.end(), [IP]
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0])) if len(m[0]) < 80 else 0
        kinds = [CARD] * (12 <= digits <= 19) + [PHONE] * (7 <= digits <= 15)
        if kinds:
            yield m.start(), m.end(), kinds


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a mention, and the word on either side of it."""
    before = [w.lower() for w in _WORD.findall(text[max(0, start - _CONTEXT) : start])[-2:]]
    after = [w.lower() for w in _WORD.findall(text[end : end + _CONTEXT])[:1]]
    found = [" ".join([*before, "_"])] if len(before) == 2 else []
    return found + [" ".join([before[-1], "_", *after])] if before and after else found


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """All mentions with what surrounds them: the seeds ``spans``, and other formats apart from those."""
    found = [(start, end, kind, [kind]) for start, kind, end in spans]
    taken, free = sorted((start, end) for start, end, *_ in found), []
    place = 0
    for start, end, kinds in sorted(_loose_formats(text)):
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        overlaps = place < len(taken) and taken[place][0] < end
        if not overlaps and (not free or free[-1][1] <= start):
            free.append((start, end, None, kinds))
    return [
        (start, end, re.sub(r"[\W_]", "", text[start:end]).lower(), kind, kinds, _patterns(text, start, end))
        for start, end, kind, kinds in found + free
    ]


def find_mentions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row of ``docs``: doc_id, the spans in fixed formats, and all mentions with their patterns."""
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    lists_of = T.StructType.fromDDL(f"fixed array<{_SPAN}>, mentions array<{_MENTION}>")
    found = T.StructType([rows.schema["doc_id"], *lists_of])
    fields = [("start", "end", "value", "kind", "kinds", "patterns"), ("start", "kind", "end")]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([(name, pa.int32()) for name in fields[1]])
        lists = {"value": pa.string(), "kinds": pa.list_(pa.int32()), "patterns": pa.list_(pa.string())}
        mention = pa.struct([(name, lists.get(name, pa.int32())) for name in fields[0]])
        for batch in batches:
            for start, end in byte_batches(pc.binary_length(batch["text"]).to_pylist()):
                part = batch.slice(start, end - start)
                texts = part["text"].to_pylist()
                spans = [fixed_formats(text) for text in texts]
                all_mentions = [mentions(text, x) for text, x in zip(texts, spans, strict=True)]
                columns = [
                    pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], pa.list_(kind))
                    for rows, names, kind in ((spans, fields[1], span), (all_mentions, fields[0], mention))
                ]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], found.names)

    return rows.mapInArrow(searched, found)


def trusted_patterns(
    contexts: DataFrame, least_known: int = 5, least_confidence: float = 0.8, unknown_weight: float = 0.1
) -> DataFrame:
    """Patterns that surround identifiers of one kind: pattern, kind, confidence.

    ``contexts`` has a row for each pattern and mention. The confidence is the share of the kind among
    the pattern's mentions, in which one of unknown kind weighs ``unknown_weight``.
    """
    counts = [F.struct(F.count_if(F.col("kind") == k).alias("known"), F.lit(k).alias("kind")) for k in range(4)]
    surrounded = F.count("kind") + unknown_weight * F.count_if(F.col("kind").isNull())
    rated = contexts.groupBy("pattern").agg(F.greatest(*counts).alias("most"), surrounded.alias("all"))
    rated = rated.where(F.col("most.known") >= least_known)
    rated = rated.select("pattern", "most.kind", (F.col("most.known") / F.col("all")).alias("confidence"))
    return rated.where(F.col("confidence") >= least_confidence)


def discover(contexts: DataFrame, rounds: int = 3, **trust: float) -> DataFrame:
    """Identifiers in other formats than the fixed ones: value and kind.

    ``contexts`` has pattern, value, kind (null if unknown) and kinds (those that the value may be), a row
    for each pattern and value. A value's confidence rises with each trusted pattern that surrounds it,
    and the kind with the highest one is taken. Rounds end early once they discover nothing.
    """
    unknown, discovered = contexts.where("kind IS NULL").drop("kind"), None
    for _ in range(rounds):
        patterns = broadcast_if_small(materialize(trusted_patterns(contexts, **trust), "trusted-patterns"))
        doubt = F.sum(F.log(F.lit(1.0) - F.col("confidence") * 0.99))
        rated = unknown.join(patterns, "pattern").where(F.array_contains("kinds", F.col("kind")))
        rated = rated.groupBy("value", "kind").agg(doubt.alias("doubt"))
        found = rated.groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("kind"))
        found = materialize(found, "discovered-identifiers")
        n, before = found.count(), discovered.count() if discovered is not None else 0
        discovered = found
        if n <= before:
            break
        labels = broadcast_if_small(found.withColumnRenamed("kind", "new"))
        known = contexts.join(labels, "value", "left").withColumn("kind", F.coalesce("kind", "new"))
        contexts = known.drop("new")
    return discovered


def _is_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    **trust: float,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, fixed, spans.

    ``fixed`` lists the personal data in fixed formats as ``kind:start:end``, joined by commas, in code
    points and without the end; the numbers count these. ``spans`` adds what trusted patterns discover,
    apart from the fixed ones. Values count once for each pattern, so copied texts don't make a pattern
    more trusted. ``trust`` goes to ``trusted_patterns``. Null and empty texts hold nothing, repeated
    rows each get a row, a null identifier stays null, and other columns are not read.
    """
    found = find_mentions(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "mentions")
    single = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    contexts = single.select(F.explode("patterns").alias("pattern"), "value", "kind", "kinds").distinct()
    discovered = discover(materialize(contexts, "contexts"), rounds, **trust)
    more = single.where("kind IS NULL").drop("kind").join(broadcast_if_small(discovered), "value")
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    everything = F.array_sort(F.concat("fixed", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    numbers = [
        F.size(F.array_remove(F.transform("fixed", _is_kind(k)), False)).cast("long").alias(f"n_{name}")
        for k, name in enumerate(KINDS)
    ]
    return found.join(broadcast_if_small(more), "row", "left").select(
        "doc_id", *numbers, _listed(F.col("fixed")).alias("fixed"), _listed(everything).alias("spans")
    )
