"""Connected components of links that many comparisons report again."""

import random

from kinderlens.llm import components


def test_repeated_links_are_read_once(spark, monkeypatch):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + k, 1000 + k // 2) for k in range(200)]
    smallest = {v: v for link in links for v in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    sizes = []
    real = components.stored

    def counted(df, name):
        out = real(df, name)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(components, "stored", counted)
    turned = [(b, a) for a, b in links]
    given = spark.createDataFrame((links + turned) * 20 + [(None, 5), (5, None)], "src long, dst long")
    got = {r.vertex: r.component for r in components.connected_components(given).collect()}
    linked = {v for a, b in links if a != b for v in (a, b)}
    assert {v: got.get(v, v) for v in linked} == {v: smallest[v] for v in linked}
    assert set(got) <= linked
    assert max(sizes) <= len(links)
