"""Reference SQL (DuckDB dialect) for the map-extract analyses.

Each constant states, over the raw tables ``osm_nodes``, ``osm_ways`` and
``osm_relations`` registered as views, what the analysis of the same name returns.
The tests run them in DuckDB and compare with the Spark jobs.
"""

# The current extract: newest version per element (null version lowest, then latest ts),
# its tags one row per entry, its way-node links, and the tag-derived node sets.
CURRENT = """
cur_nodes AS (SELECT * FROM osm_nodes QUALIFY row_number() OVER (
    PARTITION BY node_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
cur_ways AS (SELECT * FROM osm_ways QUALIFY row_number() OVER (
    PARTITION BY way_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
cur_relations AS (SELECT * FROM osm_relations QUALIFY row_number() OVER (
    PARTITION BY relation_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
cur_tags AS (
    SELECT 'node' AS element_type, node_id AS id, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS t FROM cur_nodes
    UNION ALL SELECT 'way', way_id, generate_subscripts(tags, 1) - 1, unnest(tags) FROM cur_ways
    UNION ALL SELECT 'relation', relation_id, generate_subscripts(tags, 1) - 1, unnest(tags) FROM cur_relations),
cur_way_nodes AS (
    SELECT way_id, generate_subscripts(node_refs, 1) - 1 AS pos, unnest(node_refs) AS node_id FROM cur_ways),
hump_nodes AS (SELECT node_id FROM cur_nodes
    WHERE len(list_filter(tags, lambda t: t.k = 'traffic_calming' AND t.v = 'hump')) > 0),
gate_nodes AS (SELECT node_id FROM cur_nodes
    WHERE len(list_filter(tags, lambda t: t.k = 'barrier' AND t.v = 'lift_gate')) > 0),
highway_ways AS (SELECT way_id, node_refs, list_filter(tags, lambda t: t.k = 'highway')[1].v AS htype, tags
    FROM cur_ways WHERE len(list_filter(tags, lambda t: t.k = 'highway')) > 0)
"""


def _with(body: str) -> str:
    return "WITH " + CURRENT.strip() + "\n" + body.strip()


BUILDING_COUNT_SQL = _with("""
SELECT count(*)::BIGINT AS n_buildings FROM cur_tags WHERE t.k = 'building'
""")

STREET_ADDRESS_COUNTS_SQL = _with("""
SELECT t.v AS street, count(*)::BIGINT AS n_tags FROM cur_tags WHERE t.k = 'addr:street' GROUP BY t.v
""")

STREET_ADDRESS_COUNTS_NODES_SQL = _with("""
SELECT t.v AS street, count(*)::BIGINT AS n_tags FROM cur_tags
WHERE t.k = 'addr:street' AND element_type = 'node' GROUP BY t.v
""")

MOST_UPDATED_NODE_SQL = """
SELECT 'node' AS element_type, node_id AS id, version FROM osm_nodes
ORDER BY version DESC NULLS LAST, node_id LIMIT 1
"""

MOST_UPDATED_OBJECT_SQL = """
SELECT * FROM (
    SELECT 'node' AS element_type, node_id AS id, version FROM osm_nodes
    UNION ALL SELECT 'way', way_id, version FROM osm_ways
    UNION ALL SELECT 'relation', relation_id, version FROM osm_relations) e
ORDER BY version DESC NULLS LAST, element_type, id LIMIT 1
"""

TOP_HIGHWAYS_BY_NODES_SQL = _with("""
SELECT way_id, coalesce(len(node_refs), 0)::BIGINT AS n_nodes FROM highway_ways
ORDER BY n_nodes DESC, way_id LIMIT 20
""")

AVG_BUILDING_NODES_SQL = _with("""
SELECT avg(c)::DOUBLE AS avg_nodes, floor(avg(c))::BIGINT AS avg_nodes_floor
FROM (SELECT coalesce(len(node_refs), 0) AS c FROM cur_ways
      WHERE len(list_filter(tags, lambda t: t.k = 'building')) > 0) b
""")

_HIGHWAY_TYPES = "('path', 'service', 'road', 'unclassified')"

LIFT_GATE_WAYS_SQL = _with(f"""
SELECT htype AS highway_type, count(*)::BIGINT AS n_ways FROM highway_ways
WHERE htype IN {_HIGHWAY_TYPES}
  AND len(list_filter(tags, lambda t: t.k = 'barrier' AND t.v = 'lift_gate')) > 0
GROUP BY htype
""")

LIFT_GATE_WAYS_WITH_ZEROS_SQL = _with(f"""
SELECT htype AS highway_type,
       count(*) FILTER (WHERE len(list_filter(tags, lambda t: t.k = 'barrier' AND t.v = 'lift_gate')) > 0)::BIGINT
           AS n_ways
FROM highway_ways WHERE htype IN {_HIGHWAY_TYPES} GROUP BY htype
""")

LIFT_GATE_WAYS_BY_NODE_SQL = _with(f"""
SELECT htype AS highway_type, count(*)::BIGINT AS n_ways FROM highway_ways
WHERE htype IN {_HIGHWAY_TYPES}
  AND way_id IN (SELECT way_id FROM cur_way_nodes WHERE node_id IN (SELECT node_id FROM gate_nodes))
GROUP BY htype
""")

TOP_WAYS_BY_HUMPS_SQL = _with("""
SELECT way_id, count(*)::BIGINT AS n_humps FROM cur_way_nodes
WHERE node_id IN (SELECT node_id FROM hump_nodes)
GROUP BY way_id ORDER BY n_humps DESC, way_id LIMIT 15
""")

TOP_HIGHWAYS_BY_HUMPS_SQL = _with("""
SELECT way_id, count(DISTINCT node_id)::BIGINT AS n_humps FROM cur_way_nodes
WHERE node_id IN (SELECT node_id FROM hump_nodes) AND way_id IN (SELECT way_id FROM highway_ways)
GROUP BY way_id ORDER BY n_humps DESC, way_id LIMIT 15
""")

HUMP_REFS_PER_WAY_SQL = _with("""
SELECT way_id, count(*)::BIGINT AS n_refs, count(DISTINCT node_id)::BIGINT AS n_nodes FROM cur_way_nodes
WHERE node_id IN (SELECT node_id FROM hump_nodes) GROUP BY way_id
""")

WAYS_WITH_GATE_NODES_SQL = _with("""
SELECT way_id, count(*)::BIGINT AS n_refs FROM cur_way_nodes
WHERE node_id IN (SELECT node_id FROM gate_nodes) GROUP BY way_id
""")

FLATTEN_OSM_TAGS_SQL = _with("""
SELECT element_type, id, pos::INTEGER AS pos, t.k AS k, t.v AS v FROM cur_tags
""")

BUILD_WAY_NODES_SQL = _with("""
SELECT way_id, pos::INTEGER AS pos, node_id FROM cur_way_nodes
""")

CURRENT_OSM_ELEMENTS_SQL = _with("""
SELECT 'node' AS element_type, node_id AS id, version, changeset, uid, user_name, ts, lat, lon,
       NULL::BIGINT[] AS node_refs, NULL::STRUCT("type" VARCHAR, ref BIGINT, role VARCHAR)[] AS members, tags
FROM cur_nodes
UNION ALL SELECT 'way', way_id, version, changeset, uid, user_name, ts, NULL, NULL, node_refs, NULL, tags FROM cur_ways
UNION ALL SELECT 'relation', relation_id, version, changeset, uid, user_name, ts, NULL, NULL, NULL, members, tags
FROM cur_relations
""")

ELEMENT_VERSIONS_SQL = _with("""
SELECT node_id, version FROM cur_nodes
""")

WAY_NODE_COUNTS_SQL = _with("""
SELECT way_id, coalesce(len(node_refs), 0)::BIGINT AS n_nodes FROM cur_ways
""")

WAYS_WITH_TAG_KEY_SQL = _with("""
SELECT way_id FROM highway_ways
""")

NODES_WITH_TAG_SQL = _with("""
SELECT node_id FROM hump_nodes
""")

WAYS_WITH_TAG_IN_SQL = _with(f"""
SELECT way_id FROM cur_ways
WHERE len(list_filter(tags, lambda t: t.k = 'highway' AND t.v IN {_HIGHWAY_TYPES})) > 0
""")

ADDRESSED_BUILDINGS_SQL = _with("""
SELECT way_id, list_filter(tags, lambda t: t.k = 'building')[1].v AS building,
       list_filter(tags, lambda t: t.k = 'addr:street')[1].v AS street
FROM cur_ways
WHERE len(list_filter(tags, lambda t: t.k = 'building')) > 0
  AND len(list_filter(tags, lambda t: t.k = 'addr:street')) > 0
""")

WAY_NODE_LINKS_SQL = _with("""
SELECT way_id, pos::INTEGER AS pos, node_id FROM cur_way_nodes w
WHERE EXISTS (SELECT 1 FROM osm_nodes n WHERE n.node_id = w.node_id)
""")

DANGLING_NODE_REFS_SQL = _with("""
SELECT way_id, pos::INTEGER AS pos, node_id FROM cur_way_nodes w
WHERE NOT EXISTS (SELECT 1 FROM osm_nodes n WHERE n.node_id = w.node_id)
""")

TAG_VALUE_COUNTS_SQL = _with("""
SELECT t.v AS value, count(*)::BIGINT AS n_tags FROM cur_tags WHERE t.k = 'highway' GROUP BY t.v
""")

NODE_REFS_PER_HIGHWAY_TYPE_SQL = _with("""
SELECT htype AS highway_type, count(*)::BIGINT AS n_ways,
       sum(coalesce(len(node_refs), 0))::BIGINT AS n_node_refs
FROM highway_ways GROUP BY htype
""")

RANK_HIGHWAYS_BY_NODES_SQL = _with("""
SELECT way_id, n_nodes, row_number() OVER (ORDER BY n_nodes DESC, way_id)::BIGINT AS rank
FROM (SELECT way_id, coalesce(len(node_refs), 0)::BIGINT AS n_nodes FROM highway_ways) h
""")

HIGHWAY_OF_WAYS_SQL = _with("""
SELECT way_id, htype AS highway FROM highway_ways
""")

TAG_KEY_STATS_SQL = _with("""
SELECT t.k AS k, count(*)::BIGINT AS n_tags,
       count(DISTINCT element_type || ':' || id::VARCHAR)::BIGINT AS n_elements,
       count(DISTINCT t.v)::BIGINT AS n_values
FROM cur_tags GROUP BY t.k
""")

ELEMENT_COUNTS_SQL = _with("""
SELECT 'node' AS element_type, (SELECT count(*) FROM osm_nodes)::BIGINT AS n_rows,
       (SELECT count(DISTINCT node_id) FROM osm_nodes)::BIGINT AS n_elements,
       (SELECT count(*) FROM cur_nodes WHERE len(tags) > 0)::BIGINT AS n_tagged
UNION ALL SELECT 'way', (SELECT count(*) FROM osm_ways), (SELECT count(DISTINCT way_id) FROM osm_ways),
       (SELECT count(*) FROM cur_ways WHERE len(tags) > 0)
UNION ALL SELECT 'relation', (SELECT count(*) FROM osm_relations),
       (SELECT count(DISTINCT relation_id) FROM osm_relations),
       (SELECT count(*) FROM cur_relations WHERE len(tags) > 0)
""")

ELEMENTS_PER_EDITOR_SQL = _with("""
SELECT uid, count(*) FILTER (WHERE kind = 'node')::BIGINT AS n_nodes,
       count(*) FILTER (WHERE kind = 'way')::BIGINT AS n_ways,
       count(*) FILTER (WHERE kind = 'relation')::BIGINT AS n_relations
FROM (SELECT 'node' AS kind, uid FROM cur_nodes UNION ALL SELECT 'way', uid FROM cur_ways
      UNION ALL SELECT 'relation', uid FROM cur_relations) e
WHERE uid IS NOT NULL GROUP BY uid
""")

REPEATED_TAG_KEYS_SQL = _with("""
SELECT element_type, id, t.k AS k, count(*)::BIGINT AS n_entries FROM cur_tags
GROUP BY element_type, id, t.k HAVING count(*) >= 2
""")

JUNCTION_NODES_SQL = _with("""
SELECT node_id, count(DISTINCT way_id)::BIGINT AS n_ways FROM cur_way_nodes
WHERE way_id IN (SELECT way_id FROM highway_ways) AND node_id IS NOT NULL
GROUP BY node_id HAVING count(DISTINCT way_id) >= 2
""")

WRITE_KEY_VALUE_REPORT_SQL = _with("""
SELECT coalesce(t.v, '') || chr(9) || count(*)::VARCHAR AS line FROM cur_tags
WHERE t.k = 'addr:street' GROUP BY t.v
""")

CURRENT_NODES_SQL = _with("""
SELECT node_id, version, changeset, uid, user_name, ts, lat, lon, tags FROM cur_nodes
""")

RELATION_MEMBER_KINDS_SQL = _with("""
, rel AS (SELECT list_filter(tags, lambda t: t.k = 'type')[1].v AS relation_type, members FROM cur_relations),
present AS (SELECT 'node' AS element_type, node_id AS id FROM osm_nodes
    UNION SELECT 'way', way_id FROM osm_ways UNION SELECT 'relation', relation_id FROM osm_relations),
refs AS (SELECT relation_type, unnest(members) AS m FROM rel),
missing AS (SELECT relation_type, count(*) AS n FROM refs r
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.element_type = r.m.type AND p.id = r.m.ref)
    GROUP BY relation_type),
totals AS (SELECT relation_type, count(*) AS n_relations,
    coalesce(sum(len(list_filter(members, lambda m: m.type = 'node'))), 0) AS n_node_members,
    coalesce(sum(len(list_filter(members, lambda m: m.type = 'way'))), 0) AS n_way_members,
    coalesce(sum(len(list_filter(members, lambda m: m.type = 'relation'))), 0) AS n_relation_members
    FROM rel GROUP BY relation_type)
SELECT t.relation_type, t.n_relations::BIGINT AS n_relations, t.n_node_members::BIGINT AS n_node_members,
       t.n_way_members::BIGINT AS n_way_members, t.n_relation_members::BIGINT AS n_relation_members,
       coalesce(m.n, 0)::BIGINT AS n_missing_members
FROM totals t LEFT JOIN missing m ON t.relation_type IS NOT DISTINCT FROM m.relation_type
""")

STALE_ELEMENTS_SQL = _with("""
SELECT element_type, uid, count(*)::BIGINT AS n_elements, max(ts) AS newest_edit
FROM (SELECT 'node' AS element_type, uid, ts FROM cur_nodes UNION ALL SELECT 'way', uid, ts FROM cur_ways
      UNION ALL SELECT 'relation', uid, ts FROM cur_relations) e
WHERE ts < TIMESTAMPTZ '2015-01-01 00:00:00+00' GROUP BY element_type, uid
""")

HIGHWAY_LENGTH_PER_TYPE_SQL = _with("""
, refs AS (SELECT way_id, htype, generate_subscripts(node_refs, 1) - 1 AS pos, unnest(node_refs) AS node_id
    FROM highway_ways),
loc AS (SELECT r.way_id, r.htype, r.pos, n.lat, n.lon FROM refs r JOIN cur_nodes n ON r.node_id = n.node_id
    WHERE n.lat IS NOT NULL AND n.lon IS NOT NULL),
seg AS (SELECT a.htype, 2 * 6371.0088 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
    FROM loc a JOIN loc b ON a.way_id = b.way_id AND b.pos = a.pos + 1),
lens AS (SELECT htype, sum(km) AS km FROM seg GROUP BY htype),
cnt AS (SELECT htype, count(*) AS n FROM highway_ways GROUP BY htype)
SELECT c.htype AS highway_type, c.n::BIGINT AS n_ways, round(coalesce(l.km, 0), 3) AS length_km
FROM cnt c LEFT JOIN lens l ON c.htype IS NOT DISTINCT FROM l.htype
""")

EDITS_PER_YEAR_SQL = _with("""
SELECT element_type, year(ts)::INTEGER AS year, count(*)::BIGINT AS n_elements
FROM (SELECT 'node' AS element_type, ts FROM cur_nodes UNION ALL SELECT 'way', ts FROM cur_ways
      UNION ALL SELECT 'relation', ts FROM cur_relations) e
GROUP BY element_type, year(ts)
""")
