"""Critical stretches of road, against closing each stretch in turn."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import sf_dir
from waymark.operators.bridges import cut_off
from waymark.plans import network, roads


def sides_when_closed(links):
    """For each link that alone connects its ends, by a search without it: the length on both sides."""
    around = defaultdict(list)
    for key, (a, b, length) in links.items():
        around[a].append((b, key, length))
        around[b].append((a, key, length))

    def reached(start, closed):
        nodes, todo, used = {start}, [start], {}
        while todo:
            for to, key, length in around[todo.pop()]:
                if key != closed:
                    used[key] = length
                    if to not in nodes:
                        nodes.add(to)
                        todo.append(to)
        return nodes, sum(used.values())

    found = {}
    for key, (a, b, _) in links.items():
        nodes, one = reached(a, key)
        if b not in nodes:
            found[key] = sorted((one, reached(b, key)[1]))
    return found


@pytest.mark.parametrize("n_nodes,n_links,per_block", [(60, 66, 7), (150, 160, 4), (40, 80, 100), (300, 290, 2)])
def test_equals_closing_each_link(spark, n_nodes, n_links, per_block):
    rng = np.random.default_rng(n_nodes)
    links = {}
    for i in range(n_links):  # near nodes, a few far ones, loops and double links
        a = int(rng.integers(n_nodes))
        b = int(rng.integers(n_nodes)) if i % 10 == 0 else min(n_nodes - 1, a + int(rng.integers(0, 5)))
        links[i // 3, i % 3] = (a, b, float(rng.integers(1, 100)))
    table = spark.createDataFrame([(*k, *v) for k, v in links.items()], "way_id long, seg int, from_node long, to_node long, length_m double")
    blocks = spark.range(n_nodes).selectExpr("id as node_id", f"id div {per_block} as block")
    wanted = sides_when_closed(links)
    found = {(r.way_id, r.seg): r.side_m for r in cut_off(table, blocks).collect()}
    assert found.keys() == wanted.keys() and len(found) > 3
    assert all(side in wanted[key] for key, side in found.items())
    assert cut_off(table.limit(0), blocks).count() == 0


@pytest.mark.parametrize("data,block_nodes", [("sf0.001", 40), ("odd", 50_000)])
def test_critical_roads(spark, data, block_nodes):
    links = {(r.way_id, r.seg): (r.from_node, r.to_node, r.length_m) for r in roads.road_graph(spark, sf_dir(data)).collect()}
    wanted = {key: links[key][2] + sides[0] for key, sides in sides_when_closed(links).items()}
    found = {(r.way_id, r.seg): r.lost_m for r in network.critical_roads(spark, sf_dir(data), block_nodes=block_nodes).collect()}
    assert found == pytest.approx(wanted, abs=1e-3)
