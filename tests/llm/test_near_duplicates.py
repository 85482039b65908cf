"""Large groups of differing near copies: all links are found, at a cost in proportion to the group."""

import random

import pytest

from kinderlens.llm import near_duplicates as module


def edited_copies(count: int) -> list[tuple[int, str]]:
    """Made-up copies of one text, each with three words of its own: all are linked with the text itself,
    but few with each other. Every tenth row is a chain instead, whose neighbours only are linked."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = [(count + 1, " ".join(words))]
    chain = list(words)
    for at in range(count):
        if at % 10:
            copy = list(words)
            for place in rng.sample(range(10, 190), 3):
                copy[place] = f"own{at}-{place}"
        else:
            chain[at // 10 * 7 % 200] = f"chain{at}"
            copy = list(chain)
        rows.append((at, " ".join(copy)))
    return rows


def brute_force(rows: list[tuple[int, str]]) -> dict[int, int]:
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b:
                common = len(sets[a] & sets[b])
                if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((top(a), top(b)))
                    parent[high] = low
    return {i: top(i) for i in sets}


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 40)


def test_groups_of_many_blocks_match_brute_force(spark, small_blocks):
    rows = edited_copies(400)
    got = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_force(rows)


def test_fetched_texts_grow_with_the_group_not_with_its_square(spark, small_blocks, monkeypatch):
    fetched = []
    real = module.matching_groups

    def counted(*args):
        groups = real(*args)
        fetched.append(groups.count())
        return groups

    monkeypatch.setattr(module, "matching_groups", counted)
    totals = []
    for count in (500, 2000):
        fetched.clear()
        rows = [row for row in edited_copies(count) if row[0] % 10 or row[0] > count]
        got = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert got.select("component_id").distinct().count() == 1
        totals.append(sum(fetched) / len(rows))
    assert totals[1] < 1.5 * totals[0]
