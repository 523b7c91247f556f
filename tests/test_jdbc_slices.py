import pytest

from starmart.sources.jdbc import slice_predicates


def _selects(pred: str, v):
    """Evaluate one generated predicate for a value (None is SQL NULL)."""
    if pred.endswith("IS NULL"):
        return v is None
    if v is None:
        return False
    if pred.endswith("IS NOT NULL"):
        return True
    ok = True
    for part in pred.split(" AND "):
        _, op, bound = part.split(" ")
        ok &= (v < int(bound)) if op == "<" else (v >= int(bound))
    return ok


@pytest.mark.parametrize("lo,hi,n", [(1, 100, 8), (5, 5, 4), (-50, 50, 3), (0, 7, 20), (1, 10**12, 16)])
def test_every_value_in_exactly_one_slice(lo, hi, n):
    preds = slice_predicates("appointment_id", lo, hi, n)
    values = [None, lo, hi, lo - 10, hi + 10, (lo + hi) // 2] + list(range(lo, min(hi, lo + 50) + 1))
    for v in values:
        assert sum(_selects(p, v) for p in preds) == 1, (v, preds)
