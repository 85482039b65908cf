"""The dataset manifest against hashlib, on small made-up documents."""

import hashlib
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinderlens.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def climb(nodes):
    """Root and, per node, its siblings level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in groups[at]:
                    proofs[i] += [nodes[k] for k in run if k != at]
        groups = [[i for at in run for i in groups[at]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r, r[4])))
    sources = [list(group) for _, group in groupby(rows, key=lambda r: r[1])]
    trees = [(group, *climb([leaf(r, r[4]) for r in group])) for group in sources]
    root, above = climb([t[1] for t in trees])
    out = []
    for (group, subroot, proofs), more in zip(trees, above):
        for row, proof in zip(group, proofs):
            out.append((row[0], leaf(row, row[4]), subroot, root, digest(*proof, *more)))
    return out


def made_up_rows(n, seed=3):
    rng = random.Random(seed)
    texts = [None, "", "a\nb", "\n", "ünï\ncode 😀", "long " * 5000]
    rows = [(i * 3, rng.choice([None, "", "a", "a", "a", "é", "z"]), "en", i, rng.choice([*texts, f"text {i}\n{i}"]), "clash") for i in range(n)]
    return rows + rows[:2] + [(None, "a", None, None, "no id", "clash")]


def test_states_match_the_standard_library():
    digests = np.arange(24, dtype=np.uint32).reshape(3, 8) * np.uint32(99991)
    texts = [d.astype(">u4").tobytes().hex() for d in digests]
    level = manifest.parents_of(digests)
    assert level.digests[0].astype(">u4").tobytes().hex() == digest(*texts)
    changed = manifest.resume(digests[:1], np.array([1]), np.array([3]), level.children, level.before[:, 1])
    assert changed[0].astype(">u4").tobytes().hex() == digest(texts[0], texts[0], texts[2])


def test_manifest_matches_brute_force(spark, tmp_path):
    rows = made_up_rows(60)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(str, [tuple(r[:5]) for r in found])) == sorted(map(str, expected(rows)))
    texts = {r[0]: r[4] for r in rows}
    for row in found:
        tampered = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in (texts[row.doc_id] or "")
        assert row.verified == (not tampered) == (row.folded_root == row.root)


@pytest.mark.parametrize("height", [1, 2])
def test_trees_of_many_blocks(spark, height):
    rows = made_up_rows(60)
    given = spark.createDataFrame([(r[0], r[1], leaf(r, r[4])) for r in rows], "doc_id long, source string, leaf string")
    found = manifest.verify_documents(given.withColumn("changed", F.col("leaf")), height).collect()
    assert sorted(map(str, [tuple(r[:5]) for r in found])) == sorted(map(str, expected(rows)))
    assert all(r.verified for r in found)


def test_folded_root_is_that_of_the_changed_dataset(spark):
    rows = made_up_rows(40)[:40]
    changed = [(*r[:4], "other") if r[0] == 51 else r for r in rows]
    given = spark.createDataFrame([(r[0], r[1], leaf(r, r[4]), leaf(r, "other" if r[0] == 51 else r[4])) for r in rows],
                                  "doc_id long, source string, leaf string, changed string")
    found = {r.doc_id: r for r in manifest.verify_documents(given).collect()}
    assert found[51].folded_root == expected(changed)[0][3]
    assert [i for i, r in found.items() if not r.verified] == [51]


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "00" * 32, "00" * 32)], "doc_id long, source string, leaf string, changed string")
    row = manifest.verify_documents(one).first()
    assert row.root == row.subroot == row.leaf == "00" * 32 and row.proof_sha256 == digest() and row.verified
    assert manifest.verify_documents(one.where(F.lit(False))).count() == 0
