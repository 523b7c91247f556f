"""Personal data: fixed formats against plain regular expressions, and formats that contexts discover."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.personal_data import find_personal_data, fixed_formats

SCHEMA = "doc_id long, text string, fixed string, value int"
# All persons' details here are made up for the tests.
NAMES = ["ann", "bob", "cy", "dee", "eva", "fred"]


def plainly(text):
    """The same rules as one regular expression for each kind."""

    def luhn(digits):
        each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in each) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted(
        (m.start(), kind, m.end()) for kind, (rule, keeps) in enumerate(rules) for m in re.finditer(rule, text) if keeps(m)
    )


@settings(max_examples=2000, deadline=None)
@given(st.text(st.sampled_from("ab.@@0123456789 -+().\né٣"), max_size=60))
def test_fixed_formats_equal_plain_expressions(text):
    assert fixed_formats(text) == plainly(text)


def test_fixed_formats_by_example():
    text = "ask a.b@mail.example.com or +1 (555) 555-0100 from 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111."
    assert [text[s:e] for s, _, e in fixed_formats(text)] == [
        "a.b@mail.example.com", "+1 (555) 555-0100", "10.0.0.25", "4111 1111 1111 1111",
    ]


def test_contexts_discover_other_formats(spark):
    texts = [f"please call {name} at +1 555 555 01{i:02} today" for i, name in enumerate(NAMES)]
    texts += ["please call gus at 555-0177-12 today", "we write to 555-0177-12 as well", "part 555-0199-12 is late"]
    texts += [f"mail {name} via {name}@example.com now" for name in NAMES] + ["mail hal via hal(at)example(dot)com now"]
    texts += ["", None, "please call ann at +1 555 555 0100 today"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "no identifier: 10.0.0.1", None, None)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, SCHEMA), least_known=3).collect()}
    assert len(found) == len(rows)

    def values(i):
        spans = [s.split(":") for s in found[i].spans.split(",") if s]
        return [(kind, texts[i][int(start) : int(end)]) for kind, start, end in spans]

    assert values(0) == [("phone", "+1 555 555 0100")] and found[0].n_phone == 1
    assert values(6) == values(7) == [("phone", "555-0177-12")] and found[6].n_phone == 0
    assert values(8) == []
    assert values(15) == [("email", "hal(at)example(dot)com")] and found[15].fixed == ""
    assert values(16) == [] and found[17].spans == "" and found[None].spans == "ip:15:23"


def test_copies_do_not_make_a_pattern_trusted(spark):
    rows = [(i, "order number is +1 555 555 0100 here", "", 0) for i in range(50)]
    rows.append((50, "order number is 123-456-7890 here", "", 0))
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 50").first()
    assert found.spans == ""


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
