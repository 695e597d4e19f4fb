"""Multiset fingerprints: sums, edits and comparisons, on texts made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from callmetrics.llm import multisets

SCHEMA = "doc_id long, text string, n_chars long, range string, last string, id string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join("".join(rng.choices("abcdeéfghij", k=rng.randint(2, 9))) + rng.choice("     \n") for _ in range(words))


def test_fingerprints_are_sums_of_paragraphs():
    lines = [prose(i, 30).replace("\n", " ") for i in range(40)] + ["", "", "x"]
    whole = multisets.fingerprint("\n".join(lines))
    assert (whole == multisets.fingerprint("\n".join(reversed(lines)))).all()
    with np.errstate(over="ignore"):
        assert (whole == sum(multisets.fingerprint(line) for line in lines)).all()
    assert (whole != multisets.fingerprint("\n".join(lines[1:]))).any()
    # The same pieces in another order make another paragraph.
    parts = multisets.pieces(lines[0].encode() * 9)
    assert b"".join(parts) == lines[0].encode() * 9 and len(parts) > 3
    assert (multisets.fingerprint(b"".join(parts).decode()) != multisets.fingerprint(b"".join(parts[::-1]).decode())).any()


def test_edits_touch_only_later_paragraphs():
    for seed in range(20):
        old, other = prose(seed, 5 * seed), prose(seed + 100, 50)
        new, kept = multisets.end_replaced(old, other)
        assert (multisets.edited(multisets.fingerprint(old), old, new, kept) == multisets.fingerprint(new)).all()


def test_likeness_follows_the_share_of_text():
    a, b = (prose(i, 4000).replace("\n", " ") for i in (1, 2))
    near = [multisets.likeness(multisets.fingerprint(a), multisets.fingerprint(a[: int(len(a) * share)] + b[: int(len(b) * (1 - share))])) for share in (1, 0.75, 0.5, 0)]
    assert near[0] == 1 and np.allclose(near[1:], [0.75, 0.5, 0], atol=0.12)


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_every_row_meets_its_successor(spark, ranges):
    texts = [None, "", "é" * 9, prose(7, 300), prose(7, 300), "a\nb", "b\na", "x " * 40_000, *(prose(i, 20) for i in range(30))]
    ids = [-(2**62), *random.Random(1).sample(range(-50, 10_000), len(texts) - 2), 2**62 + 1]
    rows = sorted(zip(ids, texts), key=lambda r: r[0])
    found = {r.doc_id: r for r in multisets.compare(spark.createDataFrame([(i, t, 0, "", "", "") for i, t in rows], SCHEMA).repartition(3), ranges=ranges).collect()}
    assert len(found) == len(rows)
    for (id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after, got = text or "", after or "", found[id]
        quarter = len(text) // 4
        new = text[: len(text) - quarter] + after[:quarter]
        prints = [multisets.fingerprint(t) for t in (text, new, after)]
        assert got.n_chars == len(text) and got.edited_sha256 == sha256(new.encode()).hexdigest()
        assert (got.fingerprint, got.edited_fingerprint) == tuple(map(multisets.written_out, prints[:2]))
        assert (got.near_edited, got.near_next) == tuple(multisets.likeness(prints[0], p) for p in prints[1:])


def test_odd_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert multisets.compare(frame([])).count() == 0
    alone = multisets.compare(frame([(4, "one text", 8, "", "", "")])).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(4, 1.0)]
    # Null and repeated ids: null ones come first, and each row has a result.
    rows = [(None, "n", 1, "", "", "")] * 2 + [(1, t, 1, "", "", "") for t in ("b", "a", None, "a")] + [(2, "z" * 8, 8, "", "", "")]
    found = sorted((r.doc_id is not None, r.doc_id or 0, r.edited_sha256) for r in multisets.compare(frame(rows), ranges=4).collect())
    assert len(found) == 7 and found[-1] == (True, 2, sha256(b"zzzzzzn").hexdigest())
