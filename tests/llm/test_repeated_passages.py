"""Removal of repeated passages against brute force, on made-up documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from kinderlens.llm import queries
from kinderlens.llm.fm_index import FmIndex
from kinderlens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, piece string, shared string"


def expected(rows, size):
    last, first, out = 1 << 63, {}, []
    split = [(last if i is None else i, WORD.findall(text or "")) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            first[window] = min(i, first.get(window, i))
    for (i, words), (given, _) in zip(split, rows):
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((given, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def made_up_rows():
    rng = random.Random(8)
    names = ["".join(rng.choices("abcDEéß,", k=rng.randint(1, 6))) for _ in range(60)]
    notice = rng.choices(names, k=30)
    texts = [None, "", " \n ", "one two", "again " * 60, "again " * 40, "a b " * 30]
    for _ in range(60):
        words = rng.choices(names, k=rng.randint(5, 120))
        if rng.random() < 0.6:
            at, a, b = rng.randrange(len(words)), rng.randrange(10), rng.randrange(12, 31)
            words[at:at] = notice[a:b]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[10:20] + [" ".join(rng.choices(names, k=20_000))] * 2
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [rows[3], (rows[4][0], rows[5][1]), (None, texts[12]), (None, "no one else has these words")]


@pytest.mark.parametrize(("size", "common"), [(13, 1000), (13, 0), (3, 2)])
def test_removal_matches_brute_force(spark, size, common):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(6)
    found = remove_repeated_passages(docs, size, common).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows, size)))


def test_no_rows_and_the_documents_table(spark, tmp_path):
    docs = spark.createDataFrame(made_up_rows()[:20], "doc_id long, text string")
    assert remove_repeated_passages(docs.where("false")).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_passages(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(r[:4]) for r in expected(made_up_rows()[:20], 13))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 6, 500)
    index = FmIndex(text, 4)
    for pattern in rng.integers(1, 6, (100, 4)):
        low, high = (int(x[0]) for x in index.search(pattern[None]))
        places = {k for k in range(497) if (text[k : k + 4] == pattern).all()}
        if len(places) > 1:
            assert set(index.order[low:high].tolist()) == places
        else:
            assert high - low <= 1
