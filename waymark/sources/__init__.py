"""Readers: element tables, raw OSM XML text, bike trips and stations."""

from waymark.sources.tables import (
    Extract,
    read_extract,
    read_nodes,
    read_relations,
    read_stations,
    read_table,
    read_trips,
    read_ways,
    read_xml_lines,
)

__all__ = [
    "Extract",
    "read_extract",
    "read_nodes",
    "read_relations",
    "read_stations",
    "read_table",
    "read_trips",
    "read_ways",
    "read_xml_lines",
]
