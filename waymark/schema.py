"""Fixed schemas of the tables the jobs read and write.

Element ids are unique only within one element kind, so every table keyed by element
carries the kind next to the id once kinds are mixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
TAGS = T.ArrayType(TAG)
MEMBER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
])
MEMBERS = T.ArrayType(MEMBER)
NODE_REFS = T.ArrayType(T.LongType())

_EDIT = [
    T.StructField("version", T.LongType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
]

NODES = T.StructType([T.StructField("node_id", T.LongType()), *_EDIT,
                      T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
                      T.StructField("tags", TAGS)])
WAYS = T.StructType([T.StructField("way_id", T.LongType()), *_EDIT,
                     T.StructField("node_refs", NODE_REFS), T.StructField("tags", TAGS)])
RELATIONS = T.StructType([T.StructField("relation_id", T.LongType()), *_EDIT,
                          T.StructField("members", MEMBERS), T.StructField("tags", TAGS)])

XML_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRIPS = T.StructType([
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("duration", T.LongType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_description", T.StringType()),
    T.StructField("start_station_latitude", T.DoubleType()),
    T.StructField("start_station_longitude", T.DoubleType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_description", T.StringType()),
    T.StructField("end_station_latitude", T.DoubleType()),
    T.StructField("end_station_longitude", T.DoubleType()),
])
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
])

# Element kind -> (id column of its table, kind-specific payload columns)
KIND_ID = {"node": "node_id", "way": "way_id", "relation": "relation_id"}
KIND_PAYLOAD = {"node": ["lat", "lon"], "way": ["node_refs"], "relation": ["members"]}
KIND_SCHEMA = {"node": NODES, "way": WAYS, "relation": RELATIONS}

# One row per element of any kind, as the merged current extract and the XML reader give it
ELEMENTS = T.StructType([
    T.StructField("element_type", T.StringType()),
    T.StructField("id", T.LongType()),
    *_EDIT,
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("node_refs", NODE_REFS),
    T.StructField("members", MEMBERS),
    T.StructField("tags", TAGS),
])
