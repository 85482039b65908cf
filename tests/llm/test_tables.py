"""Operators on URLs, conversations and embeddings against brute force, on small made-up rows."""

import numpy as np

from kinderlens.llm.chat import PART_TURNS, format_chats
from kinderlens.llm.embedding_links import link_embeddings
from kinderlens.llm.url_filter import filter_urls


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/ads/", "block"), ("com", "/news/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["https://A.bad.ORG/x/1?q=/y", "http://bad.org/y", "http://notbad.org/x/", "http://org", None, "no scheme", "http://s.net/ads/1", "http://s.net/news/1"]
    urls += [f"http://h{i}.com/ads/{i}" for i in range(20)] + [f"http://h{i}.com/news/{i}" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got[0] == ("a.bad.org", "/x/1", "bad.org/x/", "block") and got[1][2:] == ("org/", "allow") and got[2][2:] == ("org/", "allow")
    assert got[3] == ("org", "", None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == (None, "block") and got[7][2:] == (None, "allow") and len(got) == len(urls)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # made-up chat turns
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "turn 0"), (5, 1, "assistant", "other"), (6, None, None, None), (None, 0, "user", "lost"), (2, 0, "user", "turn 0")]
    rows += [(7, t, "user", "x") for t in range(PART_TURNS + 5)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_chats(chats, ("<", ">", ";")).collect()
    text = {(r.conv_id, r.part): r.text for r in got}
    assert set(text) == {(2, 0), (5, 0), (6, -1), (7, 0), (7, 1)}
    assert text[2, 0] == "<user>turn 0;<assistant>turn 1;<user>turn 2;<assistant>turn 3;" and text[6, -1] == "<>;"
    assert text[7, 1] == "<user>x;" * 5 and next(r.copies for r in got if r.conv_id == 2) == 2
    assert format_chats(chats.limit(0)).count() == 0


def test_kept_conversations_match_brute_force(spark):
    rng = np.random.default_rng(8)
    # made-up chat turns of two words, so that many conversations are prefixes or copies of others
    said = {c: tuple(rng.choice(["yes", "no"], rng.integers(1, 8)).tolist()) for c in range(150)}
    chats = spark.createDataFrame([(c, t, "user", word) for c, words in said.items() for t, word in enumerate(words)],
                                  "conv_id long, turn long, role string, text string")
    maximal = {w for w in said.values() if not any(len(o) > len(w) and o[: len(w)] == w for o in said.values())}
    want = {(min(c for c, o in said.items() if o == w), sum(o == w for o in said.values()), " ".join(w) + " ") for w in maximal}
    got = format_chats(chats.repartition(5), ("", "", " ")).collect()
    assert {(r.conv_id, r.copies, r.text.replace("user", "")) for r in got} == want and len(got) == len(want)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centers for s in (0.1, 0.2, 0.3, 0.35, 0.4, 0.5) for _ in range(6)]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    while (lower := np.array([group[x].min() for x in linked])).tolist() != group.tolist():
        group = lower
    want = {i: (int(linked[i].sum()) - 1, int(g), i == g) for i, g in enumerate(group)}
    want |= {len(vectors) + k: (0, len(vectors) + k, True) for k in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(table).collect()} == want
    assert link_embeddings(table.limit(0)).count() == 0
