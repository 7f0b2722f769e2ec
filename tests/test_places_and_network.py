"""Nearest places, misspelt streets and ways along the roads, against plain Python versions."""

from __future__ import annotations

import heapq
import math
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, sf_dir
from waymark.operators.nearest import nearest
from waymark.operators.spelling import within_edits
from waymark.plans import network, places

CURRENT = """
WITH n AS (SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
     w AS (SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
     r AS (SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY relation_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1)
"""


def meters(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


class Map:
    """The current extract and the stations of a folder, in memory."""

    def __init__(self, data):
        con = duck_for(sf_dir(data))
        tagged = lambda rows: [(*r[:-1], [(t["k"], t["v"]) for t in r[-1] or []]) for r in rows]
        self.nodes = tagged(con.execute(f"{CURRENT} SELECT node_id, lat, lon, tags FROM n").fetchall())
        self.ways = tagged(con.execute(f"{CURRENT} SELECT way_id, node_refs, tags FROM w").fetchall())
        self.relations = tagged(con.execute(f"{CURRENT} SELECT relation_id, members, tags FROM r").fetchall())
        self.at = {i: (lat, lon) for i, lat, lon, _ in self.nodes if lat is not None and lon is not None}
        self.stations = con.execute("SELECT station_id, name, lat, lon FROM bike_stations").fetchall()
        self.roads = {i: [x for x in refs or [] if x in self.at] for i, refs, tags in self.ways if any(k == "highway" for k, _ in tags)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def town(request):
    found = Map(request.param)
    found.folder = sf_dir(request.param)
    return found


def test_nearest_everywhere(spark):
    """Made-up points all over the globe, also at the poles and the date line."""
    rng = random.Random(3)
    odd = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (89.9, -170.0), (None, 1.0)]
    targets = odd + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)] + [(59.9 + rng.random() / 100, 10.7) for _ in range(200)] * 2
    searches = odd[::-1] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)] + [(59.9, 10.7)]
    frame = lambda rows, name: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"{name} long, lat double, lon double")
    found = {r.s: r for r in nearest(frame(searches, "s"), "s", frame(targets, "t"), ["t"]).collect()}
    assert sorted(found) == [i for i, s in enumerate(searches) if s[0] is not None]
    for i, r in found.items():
        ranked = sorted((meters(searches[i], t), j) for j, t in enumerate(targets) if t[0] is not None)
        assert r.distance_m == pytest.approx(ranked[0][0], abs=0.01)
        assert meters(searches[i], targets[r.t]) == pytest.approx(ranked[0][0], abs=0.01)
    assert nearest(frame(searches, "s"), "s", frame([], "t"), ["t"]).collect() == []


def test_nearest_street(spark, town):
    streets = []
    for _, lat, lon, tags in town.nodes:
        street = next((v for k, v in tags if k == "addr:street" and v), None)
        streets += [((lat, lon), street)] if street and lat is not None and lon is not None else []
    for _, refs, tags in town.ways:
        street = next((v for k, v in tags if k == "addr:street" and v), None)
        streets += [(town.at[x], street) for x in refs or [] if x in town.at] if street else []
    found = {r.station_id: r for r in places.nearest_street_to_station(spark, town.folder).collect()}
    assert len(found) == len(town.stations)
    for i, name, *at in town.stations:
        distance, street = min((meters(at, p), s.encode()) for p, s in streets)
        assert (found[i].name, found[i].street.encode()) == (name, street)
        assert found[i].distance_m == pytest.approx(distance, abs=0.01)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_pair_within_two_edits_is_lost(spark):
    """Made-up words with long common beginnings, and some beyond the basic plane."""
    rng = random.Random(1)
    words = {"", "a", "ab", "ba", "😀b", "😀", "x" * 300}
    for stem in ("abab", "ba", "a" * 15, "abba" * 6):
        for _ in range(60):
            word = list(stem)
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            words.add("".join(word))
    words = sorted(words)
    left, right = (spark.createDataFrame([(w,) for w in [*part, None]], f"{name} string") for part, name in ((words[::2], "l"), (words[1::2], "r")))
    found = {(r.l, r.r): r.distance for r in within_edits(left, "l", right, "r").collect()}
    wanted = {(a, b): edits(a, b) for a in words[::2] for b in words[1::2]}
    assert found == {pair: d for pair, d in wanted.items() if d <= 2} and len(found) > 500


def test_unmatched_streets(spark, town):
    roads = {v for _, _, tags in town.ways if any(k == "highway" for k, _ in tags) for k, v in tags if k == "name" and v is not None}
    counts = defaultdict(int)
    for *_, tags in town.nodes + town.ways + town.relations:
        for k, v in tags:
            counts[v] += k == "addr:street" and v is not None
    key = lambda name: unicodedata.normalize("NFC", name).strip().lower()
    keys = [(key(r), r.encode()) for r in roads]
    wanted = []
    for street, n in counts.items():
        if n and street not in roads:
            own = key(street)
            distance, road = min(((edits(own, k), r) for k, r in keys if abs(len(k) - len(own)) <= 2), default=(9, b""))
            wanted.append((street, n, road.decode() if distance <= 2 else None, distance if distance <= 2 else None))
    assert sorted(map(tuple, places.unmatched_street_addresses(spark, town.folder).collect()), key=str) == sorted(wanted, key=str)


def shortest(links, starts):
    """Distance and source of each node, by Dijkstra's algorithm from all sources at once."""
    best, heap = {}, sorted(starts)
    while heap:
        distance, source, node = heapq.heappop(heap)
        if node not in best:
            best[node] = (distance, source)
            for other, length in links[node].items():
                heapq.heappush(heap, (distance + length, source, other))
    return best


@pytest.mark.parametrize("block_nodes", [1_500, 50_000])
def test_road_distance(spark, town, block_nodes):
    links = defaultdict(dict)
    for points in town.roads.values():
        for a, b in zip(points, points[1:], strict=False):
            links[a][b] = links[b][a] = meters(town.at[a], town.at[b])
    nodes = {x for points in town.roads.values() for x in points}
    starts = []
    for station, _, *at in town.stations:
        distance, node = min((meters(at, town.at[x]), x) for x in nodes)
        starts.append((distance, station, node))
    best = shortest(links, starts)
    found = network.road_distance_to_station(spark, town.folder, block_nodes=block_nodes).collect()
    assert sorted(r.node_id for r in found) == sorted(nodes) and 0 < len(best) < len(nodes)
    for r in found:
        distance, station = best.get(r.node_id, (None, None))
        assert r.station_id == station and r.distance_m == (distance and pytest.approx(distance, abs=0.01))


def test_road_to_and_fro(spark, monkeypatch):
    """Made-up roads whose points lie in two towns by turns, with a ring, a repeated point and one out of reach."""
    from waymark import schema as S
    from waymark.operators import shortest as operator
    from waymark.sources.tables import Extract

    at = {i: (59.0 + i % 2 + i / 10_000, 10.0 + i % 2) for i in range(130)}
    roads = {1: [*range(60)], 2: [59, *range(60, 100), 59], 3: [100, 100, 30, 101], 4: [*range(110, 115)], 5: [115]}
    row = lambda schema, **values: tuple(values.get(f.name) for f in schema.fields)
    nodes = [row(S.NODES, node_id=i, version=1, lat=a, lon=b) for i, (a, b) in at.items()]
    ways = [row(S.WAYS, way_id=i, version=1, node_refs=refs, tags=[("highway", "path")]) for i, refs in roads.items()]
    made = Extract(spark.createDataFrame(nodes, S.NODES), spark.createDataFrame(ways, S.WAYS), spark.createDataFrame([], S.RELATIONS))
    stations = [(7, *at[3]), (5, *at[3]), (6, at[70][0], at[70][1] + 1e-6)]
    links = defaultdict(dict)
    for refs in roads.values():
        for a, b in zip(refs, refs[1:], strict=False):
            links[a][b] = links[b][a] = meters(at[a], at[b])
    best = shortest(links, [(0.0, 7, 3), (0.0, 5, 3), (meters(stations[2][1:], at[70]), 6, 70)])

    rounds, work_path = [], operator.work_path
    monkeypatch.setattr(operator, "work_path", lambda spark, name: rounds.append(name) or work_path(spark, name))
    found = network.road_distance_to_station(spark, "", extract=made, block_nodes=2,
                                             stations=spark.createDataFrame(stations, "station_id long, lat double, lon double"))
    found = {r.node_id: (r.distance_m, r.station_id) for r in found.collect()}
    assert sorted(found) == sorted({x for refs in roads.values() for x in refs})
    for node, (distance, station) in found.items():
        wanted = best.get(node, (None, None))
        assert station == wanted[1] and distance == (wanted[0] if wanted[0] is None else pytest.approx(wanted[0], abs=0.01))
    assert rounds.count("nearer") < 10  # not one for each point of a road


def inside(at, lines):
    """Even-odd rule with a line to the east."""
    y, x = at
    return sum((a[0] > y) != (b[0] > y) and x < a[1] + (y - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) for a, b in lines) % 2 == 1


def areas_around(town, points):
    """Areas around each point, one by one."""
    keys = lambda tags: {k for k, _ in tags}
    refs = {i: r for i, r, _ in town.ways}
    areas = [("way", i, [i]) for i, _, tags in town.ways if keys(tags) & {"landuse", "boundary"}]
    areas += [("relation", i, list({m["ref"] for m in members or [] if m["type"] == "way"})) for i, members, tags in town.relations
              if keys(tags) & {"landuse", "boundary"} and {("type", "multipolygon"), ("type", "boundary")} & set(tags)]
    found = set()
    for kind, i, ways in areas:
        if any(not refs.get(w) or any(x not in town.at for x in refs[w]) for w in ways):
            continue
        ends = [x for w in ways for x in (refs[w][0], refs[w][-1])]
        if all(ends.count(x) % 2 == 0 for x in ends):
            lines = [(town.at[a], town.at[b]) for w in ways for a, b in zip(refs[w], refs[w][1:], strict=False)]
            found |= {(p, kind, i) for p, *at in points if inside(at, lines)}
    return found


def test_stations_per_area(spark, town):
    """The stations, and made-up points next to the corners of all areas."""
    points = [(i, lat, lon) for i, _, lat, lon in town.stations]
    corners = [town.at[x] for _, refs, tags in town.ways if {k for k, _ in tags} & {"landuse", "boundary"} for x in refs or [] if x in town.at]
    points += [(10_000_000 + i, lat + 1e-4, lon + 1e-5) for i, (lat, lon) in enumerate(corners)]
    frame = spark.createDataFrame(points, "station_id long, lat double, lon double")
    found = places.stations_per_area(spark, town.folder, stations=frame).collect()
    assert len(found) == len(set(found)) > 0 and set(map(tuple, found)) == areas_around(town, points)


def test_split_outline_with_hole(spark):
    """A made-up relation: two ways around it, one around a hole; another one has a gap."""
    from waymark import schema as S
    from waymark.sources.tables import Extract

    corners = [(0, 0), (0, 4), (4, 4), (4, 0), (1, 1), (1, 2), (2, 2), (2, 1)]
    row = lambda schema, **values: tuple(values.get(f.name) for f in schema.fields)
    tags = [("type", "multipolygon"), ("landuse", "forest")]
    nodes = [row(S.NODES, node_id=i, version=1, lat=float(a), lon=float(b)) for i, (a, b) in enumerate(corners)]
    ways = [row(S.WAYS, way_id=i, version=1, node_refs=refs) for i, refs in ((1, [0, 1, 2]), (2, [0, 3, 2]), (3, [4, 5, 6, 7, 4]))]
    relations = [row(S.RELATIONS, relation_id=i, version=1, tags=tags, members=[("way", w, "") for w in members]) for i, members in ((1, [1, 2, 3, 3]), (2, [1, 3]), (3, [1, 2, 9]))]
    made = Extract(spark.createDataFrame(nodes, S.NODES), spark.createDataFrame(ways, S.WAYS), spark.createDataFrame(relations, S.RELATIONS))
    stations = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 5.0, 3.0)], "station_id long, lat double, lon double")
    assert [tuple(r) for r in places.stations_per_area(spark, "", extract=made, stations=stations).collect()] == [(1, "relation", 1)]


def test_empty_map(spark, town):
    from waymark.sources.tables import Extract, read_extract

    whole = read_extract(spark, town.folder)
    none = Extract(*(t.where(F.lit(False)) for t in (whole.nodes, whole.ways, whole.relations)))
    found = places.nearest_street_to_station(spark, town.folder, extract=none)
    assert found.where("street is null and distance_m is null").count() == len(town.stations)
    assert network.road_distance_to_station(spark, town.folder, extract=none).count() == 0
    assert places.unmatched_street_addresses(spark, town.folder, extract=none).count() == 0
    assert places.stations_per_area(spark, town.folder, extract=none).count() == 0
