"""Manifest digests against a plain tree, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from callmetrics.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands left and right of its way up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 16])))
        at, level = [i // 16 for i in at], [H(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def expected(rows: list[tuple], found: dict[int, str | None]) -> dict[int, tuple]:
    leaf = lambda values: H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_tree([leaf(r[:5]) for r in members]) for members in groups.values()]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = {}
    for members, (subroot, paths), upper in zip(groups.values(), trees, above):
        for row, path in zip(members, paths):
            way = path + upper
            node = leaf((*row[:4], found.get(row[0], row[4])))
            for left, right in way:
                node = H(left, node, right)
            out[row[0]] = (leaf(row[:5]), subroot, root, H(*(a + b for a, b in way)), node)
    return out


def test_addresses_are_a_permutation_with_the_root_first():
    for levels in range(1, 5):
        places = [manifest.address(levels, depth, np.arange(16**depth)) for depth in range(levels)]
        assert places[0][0] == 0
        assert sorted(np.concatenate(places)) == list(range(sum(16**d for d in range(levels))))
    # Cut at half height: the root and its children come first, then each grandchild with its own children.
    assert manifest.address(4, 1, np.array([15]))[0] == 16
    assert manifest.address(4, 2, np.array([0, 1])).tolist() == [17, 34]


@pytest.mark.parametrize("leaves", [4096, 16])
def test_proofs_are_those_of_a_plain_tree(spark, monkeypatch, leaves):
    """Groups of 1 to 700 rows, one without a name; also with subtrees so small that several layers are needed."""
    monkeypatch.setattr(manifest, "HEIGHT", {4096: 3, 16: 1}[leaves])
    monkeypatch.setattr(manifest, "LEAVES", leaves)
    rng = random.Random(3)
    sizes = {None: 5, "": 1, "a": 700, "B": 17, "é": 16, "zz": 257, **{f"s{i}": 2 for i in range(15)}}
    ids = rng.sample(range(-500, 5000), sum(sizes.values()))
    texts = [None, "", "Some Words", "línea\nÜber", "x" * 70_000]
    rows = [(ids.pop(), source, rng.choice([None, "en"]), rng.choice([None, 3, -1]), rng.choice(texts[:4]), "x", "y") for source, n in sizes.items() for _ in range(n)]
    rows[3] = (*rows[3][:4], texts[4], "x", "y")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    lost = {r[0]: None for r in rows if r[0] % 7 == 0}
    found = manifest.manifest(docs, {"text": F.when(F.col("doc_id") % 7 != 0, F.col("text"))}).collect()
    got = {r.doc_id: tuple(r)[1:] for r in found}
    assert len(found) == len(rows) and got == expected(rows, lost)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a", None, None, "t", "", "")] * 3 + [(1, "a", None, None, None, "", "")] * 20
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 23 and all(r.folded_root == r.root == r.subroot for r in found)
    assert {r.doc_id for r in found} == {None, 1}
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_documents_are_found_out(spark, small_dir):
    found = manifest.document_manifest(spark, small_dir)
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = found.join(texts, "doc_id").select("verified", ((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.col("text").rlike("[A-Z]")).alias("changed")).collect()
    assert len(rows) == texts.count() and {r.changed for r in rows} == {True, False}
    assert all(r.verified != r.changed for r in rows)
