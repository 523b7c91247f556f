"""A plain-Python, line-by-line implementation of the staged-CSV rules, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

FACT = ["appointment_id", "patient_id", "treatment_id", "dentist_id", "appointment_date",
        "total_cost", "insurance_coverage", "patient_payment"]
IDS = FACT[:4]
AMOUNTS = FACT[5:]


def split(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"').strip(" ")
        out.append(t)
    return out


def parse(col: str, v: str):
    if col in IDS:
        if re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
            return int(v)
        return None
    if col in AMOUNTS:
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", v):
            d = Decimal(v)
            return d.quantize(Decimal("0.01")) if abs(d) < Decimal("1e10") else None
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        except ValueError:
            return None
    return None


def bind(rows, by_name: bool):
    """rows: (file_name, line_no, line). Returns {(file, line_no): (raw_line, reason, values)}."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    out = {}
    for f, items in files.items():
        header = None
        data = []
        for n, line in sorted(items):
            raw = line[:-1] if line.endswith("\r") else line
            text = raw[1:] if raw.startswith("﻿") else raw
            if text == "":
                continue
            if n == 1:
                header = [x.lower() for x in split(text)]
            else:
                data.append((n, raw, split(text)))
        complete = header is not None and all(header.count(c) == 1 for c in FACT)
        for n, raw, fields in data:
            if by_name:
                if not complete:
                    out[(f, n)] = (raw, "header", None)
                    continue
                if len(fields) != len(header):
                    out[(f, n)] = (raw, "field_count", None)
                    continue
                texts = [fields[header.index(c)] for c in FACT]
            else:
                if len(fields) != 8:
                    out[(f, n)] = (raw, "field_count", None)
                    continue
                texts = fields
            values = tuple(parse(c, t) for c, t in zip(FACT, texts))
            out[(f, n)] = (raw, None if all(v is not None for v in values) else "bad_value", values)
    return out


def accepted(bound) -> dict:
    bad = {f for (f, _), (_, reason, _) in bound.items() if reason is not None}
    return {k: v[2] for k, v in bound.items() if k[0] not in bad}


def file_report(rows, bound) -> dict:
    report = {f: [0, 0] for f, _, _ in rows}
    for (f, _), (_, reason, _) in bound.items():
        report[f][0] += 1
        report[f][1] += reason is not None
    return {f: (n, bad, "loaded" if n > 0 and bad == 0 else "rejected") for f, (n, bad) in report.items()}
