"""Map-extract analyses against their DuckDB reference SQL, on three table sets."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck_for, sf_dir
from waymark.plans import osm, osm_sql

CASES = [
    ("building_count", osm.building_count, osm_sql.BUILDING_COUNT_SQL, False),
    ("street_address_counts", osm.street_address_counts, osm_sql.STREET_ADDRESS_COUNTS_SQL, False),
    ("street_address_counts_nodes", osm.street_address_counts_nodes, osm_sql.STREET_ADDRESS_COUNTS_NODES_SQL, False),
    ("most_updated_node", osm.most_updated_node, osm_sql.MOST_UPDATED_NODE_SQL, True),
    ("most_updated_object", osm.most_updated_object, osm_sql.MOST_UPDATED_OBJECT_SQL, True),
    ("top_highways_by_nodes", osm.top_highways_by_nodes, osm_sql.TOP_HIGHWAYS_BY_NODES_SQL, True),
    ("avg_building_nodes", osm.avg_building_nodes, osm_sql.AVG_BUILDING_NODES_SQL, False),
    ("lift_gate_ways", osm.lift_gate_ways, osm_sql.LIFT_GATE_WAYS_SQL, False),
    ("lift_gate_ways_with_zeros", osm.lift_gate_ways_with_zeros, osm_sql.LIFT_GATE_WAYS_WITH_ZEROS_SQL, False),
    ("lift_gate_ways_by_node", osm.lift_gate_ways_by_node, osm_sql.LIFT_GATE_WAYS_BY_NODE_SQL, False),
    ("top_ways_by_humps", osm.top_ways_by_humps, osm_sql.TOP_WAYS_BY_HUMPS_SQL, True),
    ("top_highways_by_humps", osm.top_highways_by_humps, osm_sql.TOP_HIGHWAYS_BY_HUMPS_SQL, True),
    ("hump_refs_per_way", osm.hump_refs_per_way, osm_sql.HUMP_REFS_PER_WAY_SQL, False),
    ("ways_with_gate_nodes", osm.ways_with_gate_nodes, osm_sql.WAYS_WITH_GATE_NODES_SQL, False),
    ("flatten_osm_tags", osm.flatten_osm_tags, osm_sql.FLATTEN_OSM_TAGS_SQL, False),
    ("build_way_nodes", osm.build_way_nodes, osm_sql.BUILD_WAY_NODES_SQL, False),
    ("current_osm_elements", osm.current_osm_elements, osm_sql.CURRENT_OSM_ELEMENTS_SQL, False),
    ("element_versions", osm.element_versions, osm_sql.ELEMENT_VERSIONS_SQL, False),
    ("way_node_counts", osm.way_node_counts, osm_sql.WAY_NODE_COUNTS_SQL, False),
    ("ways_with_tag_key", osm.ways_with_tag_key, osm_sql.WAYS_WITH_TAG_KEY_SQL, False),
    ("nodes_with_tag", osm.nodes_with_tag, osm_sql.NODES_WITH_TAG_SQL, False),
    ("ways_with_tag_in", osm.ways_with_tag_in, osm_sql.WAYS_WITH_TAG_IN_SQL, False),
    ("addressed_buildings", osm.addressed_buildings, osm_sql.ADDRESSED_BUILDINGS_SQL, False),
    ("way_node_links", osm.way_node_links, osm_sql.WAY_NODE_LINKS_SQL, False),
    ("dangling_node_refs", osm.dangling_node_refs, osm_sql.DANGLING_NODE_REFS_SQL, False),
    ("tag_value_counts", osm.tag_value_counts, osm_sql.TAG_VALUE_COUNTS_SQL, False),
    ("node_refs_per_highway_type", osm.node_refs_per_highway_type, osm_sql.NODE_REFS_PER_HIGHWAY_TYPE_SQL, False),
    ("rank_highways_by_nodes", osm.rank_highways_by_nodes, osm_sql.RANK_HIGHWAYS_BY_NODES_SQL, False),
    ("highway_of_ways", osm.highway_of_ways, osm_sql.HIGHWAY_OF_WAYS_SQL, False),
    ("tag_key_stats", osm.tag_key_stats, osm_sql.TAG_KEY_STATS_SQL, False),
    ("element_counts", osm.element_counts, osm_sql.ELEMENT_COUNTS_SQL, False),
    ("elements_per_editor", osm.elements_per_editor, osm_sql.ELEMENTS_PER_EDITOR_SQL, False),
    ("repeated_tag_keys", osm.repeated_tag_keys, osm_sql.REPEATED_TAG_KEYS_SQL, False),
    ("junction_nodes", osm.junction_nodes, osm_sql.JUNCTION_NODES_SQL, False),
    ("write_key_value_report", osm.write_key_value_report, osm_sql.WRITE_KEY_VALUE_REPORT_SQL, False),
    ("relation_member_kinds", osm.relation_member_kinds, osm_sql.RELATION_MEMBER_KINDS_SQL, False),
    ("stale_elements", osm.stale_elements, osm_sql.STALE_ELEMENTS_SQL, False),
    ("edits_per_year", osm.edits_per_year, osm_sql.EDITS_PER_YEAR_SQL, False),
    ("highway_length_per_type", osm.highway_length_per_type, osm_sql.HIGHWAY_LENGTH_PER_TYPE_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data, name, fn, sql, ordered):
    folder = sf_dir(data)
    assert_same(fn(spark, folder), duck_for(folder), sql, ordered=ordered)
