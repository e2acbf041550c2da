"""Connected components over links that arrive in two parts."""

from __future__ import annotations

import random

from revwise.llm.tables import connected_components, joined_components


def smallest_reachable(links):
    root = {node: node for link in links for node in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_later_links_join_components(spark):
    pick = random.Random(8)
    early = [(i, i + 1) for i in range(0, 30, 2)] + [(50, i) for i in range(51, 60)]
    late = [(pick.randrange(40), pick.randrange(40)) for _ in range(12)] + [(70, 59), (80, 81), (81, 80)]
    late = [(a, b) for a, b in late if a != b]
    first, second = (spark.createDataFrame(links, "a long, b long") for links in (early, late))
    roots = connected_components(first)
    assert {r.node: r.root for r in roots.collect()} == smallest_reachable(early)
    rows = joined_components(roots, second).collect()
    assert {r.node: r.root for r in rows} == smallest_reachable(early + late)
    assert len(rows) == len({r.node for r in rows})
