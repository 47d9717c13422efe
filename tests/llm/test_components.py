"""Connected components of made-up links against a plain search."""

import random

from medmatch.llm.components import connected_components


def test_components_are_named_by_their_smallest_id(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    links = [*chain, *star, (3, 3), *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60))]
    links += links[:20] + [(b, a) for a, b in links[:20]]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected: dict[int, int] = {}
    for start in sorted(near):
        waiting = [start] if start not in expected else []
        while waiting:
            if (x := waiting.pop()) not in expected:
                expected[x] = start
                waiting += near[x]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected)
    assert {r["id"]: r["component"] for r in got} == expected


def test_no_links(spark):
    found = connected_components(spark.createDataFrame([(1, 1)], "a long, b long"))
    assert found.columns == ["id", "component"] and found.count() == 0
