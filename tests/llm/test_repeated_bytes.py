from collections import Counter

import pytest

from lobbylens.llm.repeated_bytes import drop_repeated_bytes


def brute_force(rows, length):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[p:p + length] for b in data.values() for p in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        spans = sum(1 for p, x in enumerate(gone) if x and not (p and gone[p - 1]))
        out[i] = (len(b), sum(gone), spans, bytes(c for c, x in zip(b, gone) if not x))
    return out


@pytest.mark.parametrize("length", [400, 60])
def test_equals_brute_force(docs, rows, space, length):
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in drop_repeated_bytes(docs, space, length).collect()}
    want = brute_force(rows, length)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want
    assert sum(1 for x in want.values() if 0 < x[1] < x[0]) > 5


def test_without_rows(none, space):
    assert drop_repeated_bytes(none, space).collect() == []
