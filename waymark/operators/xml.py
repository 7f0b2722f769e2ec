"""Assemble OSM XML text lines into elements and parse them.

Input: ``(file_name, line_no, line)``, one row per line of each file, in any storage
order.  Lines are first cut before every tag that opens an element (``<node``, ``<way`` or
``<relation``) or belongs to the document (declaration, ``<osm>``, ``</osm>``, ``<bounds>``,
comments), wherever it stands.  An element is its opening piece and every following piece up
to the next opening one, minus those of the document.  Each element's text is parsed on its
own with ``from_xml``, so a malformed element is rejected alone and never swallows its
neighbours.  A comment that ends on its line is left out with all it holds; elements inside a
comment of several lines are read like any other.

The job is splittable and shuffles the lines once:

1. Lines are cut into blocks of ``block_lines`` consecutive lines per file.  A table
   with one row per block holds the block's first and last opening line; a running
   maximum over it gives each block the opening line it inherits from earlier
   blocks, and a look-ahead tells whether its last element runs into the next block.
2. The lines are hash-partitioned by (file, block).  Inside a block, a window finds
   the owning opening line of every line.  Lines are grouped by (file, block, owner)
   without another exchange, because the partitioning by (file, block) already
   clusters that key.
3. Only pieces of elements that cross a block boundary (at most two per boundary)
   are shuffled again and merged; all other elements are complete already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark.operators.joins import join_checked

OPENING = r"^\s*<(node|way|relation)(?=[\s/>]|\z)"
COMMENT = r"<!--.*?-->"
CUT = r"(?=<(?:node|way|relation)(?:[\s/>]|\z))|(?=<(?:\?xml|!--|!DOCTYPE|/?osm[\s>]|bounds[\s/>]))|(?<=</osm>)"
DOCUMENT_LINE = r"^\s*(<\?xml|<!--|<!DOCTYPE|</?osm[\s>]|<bounds[\s/>])"
BLOCK_LINES = 1 << 16

# Attributes are read as strings and converted afterwards, so a bad number rejects
# the element explicitly instead of silently becoming null.
RAW_ELEMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_version", T.StringType()),
    T.StructField("_changeset", T.StringType()),
    T.StructField("_uid", T.StringType()),
    T.StructField("_user", T.StringType()),
    T.StructField("_timestamp", T.StringType()),
    T.StructField("_lat", T.StringType()),
    T.StructField("_lon", T.StringType()),
    T.StructField("tag", T.ArrayType(T.StructType([
        T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())]))),
    T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.StringType())]))),
    T.StructField("member", T.ArrayType(T.StructType([
        T.StructField("_type", T.StringType()), T.StructField("_ref", T.StringType()),
        T.StructField("_role", T.StringType())]))),
])
ROOTED = T.StructType([*(T.StructField(kind, RAW_ELEMENT) for kind in ("node", "way", "relation")),
                       T.StructField("_corrupt_record", T.StringType())])
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def _joined_text(pieces: Column) -> Column:
    """Concatenate an array of struct(place, text) in order.  A line break comes before each piece that
    begins a line, and nowhere else: a value that was cut keeps its characters."""
    return F.concat_ws("", F.transform(F.array_sort(pieces), lambda p: F.when(p["place"]["piece"] == 0, F.concat(F.lit("\n"), p["text"]))
                                       .otherwise(p["text"])))


def assemble_elements(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per element opening line: file_name, line_no, element_type, text."""
    marked = (lines.select("file_name", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint").alias("block"),
                           "line_no", F.posexplode(F.split(F.regexp_replace("line", COMMENT, ""), CUT, -1)).alias("piece", "line"))
              .withColumn("place", F.struct("line_no", "piece")).drop("line_no", "piece")
              .withColumn("kind", F.regexp_extract("line", OPENING, 1))
              .withColumn("opening", F.when(F.col("kind") != "", F.col("place"))))

    per_file = Window.partitionBy("file_name").orderBy("block")
    blocks = (marked.groupBy("file_name", "block")
              .agg(F.min("place").alias("first_line"), F.min("opening").alias("first_open"),
                   F.max("opening").alias("last_open"))
              .withColumn("inherited", F.max("last_open").over(
                  per_file.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("next_first_line", F.lead("first_line").over(per_file))
              .withColumn("next_first_open", F.lead("first_open").over(per_file))
              .withColumn("next_block", F.lead("block").over(per_file))
              # the block's last element continues when the next block starts with
              # lines before its own first opening line
              .withColumn("runs_on", F.coalesce(
                  (F.col("next_block") == F.col("block") + 1)
                  & (F.col("next_first_open").isNull() | (F.col("next_first_line") < F.col("next_first_open"))),
                  F.lit(False)))
              .select("file_name", "block", "inherited", "last_open", "runs_on"))

    # the window below clusters by (file, block); the grouping after it reuses that
    placed = join_checked(marked, blocks, ["file_name", "block"], "inner")
    in_block = Window.partitionBy("file_name", "block").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    owned = (placed.withColumn("owner", F.coalesce(F.max("opening").over(in_block), F.col("inherited")))
             .where(F.col("owner").isNotNull()
                    & (F.col("opening").isNotNull() | ~F.col("line").rlike(DOCUMENT_LINE))))

    pieces = (owned.groupBy("file_name", "block", "owner")
              .agg(F.collect_list(F.struct("place", F.col("line").alias("text"))).alias("parts"),
                   F.max(F.when(F.col("opening").isNotNull(), F.col("kind"))).alias("element_type"),
                   F.first("last_open").alias("last_open"), F.first("runs_on").alias("runs_on"))
              .withColumn("partial", (F.floor(F.col("owner.line_no") / F.lit(block_lines)) != F.col("block"))
                          | ((F.col("owner") == F.col("last_open")) & F.col("runs_on")))
              .select("file_name", "owner", "element_type", "parts", "partial"))

    merged = (pieces.where(F.col("partial")).groupBy("file_name", "owner")
              .agg(F.max("element_type").alias("element_type"), F.flatten(F.collect_list("parts")).alias("parts")))
    elements = pieces.where(~F.col("partial")).drop("partial").unionByName(merged)
    return elements.select("file_name", F.col("owner.line_no").alias("line_no"), "element_type", _joined_text(F.col("parts")).alias("text"))


def parse_elements(elements: DataFrame) -> DataFrame:
    """Parse assembled elements: adds ``accepted`` and the typed element columns.

    An element is rejected when its text is not well-formed XML on its own, or when
    its id, a present version, or any node/member ref is not an integer.  Of the other
    attributes, one that cannot be read is null."""
    # inside a root of its own, anything left open or closed too often breaks the text
    rooted = F.from_xml(F.concat(F.lit("<element>"), "text", F.lit("</element>")), ROOTED, XML_OPTIONS)
    parsed = elements.withColumn("root", rooted).withColumn("p", F.coalesce("root.node", "root.way", "root.relation"))
    nd = F.coalesce(F.col("p.nd"), F.array())
    member = F.coalesce(F.col("p.member"), F.array())
    bad_ref = F.exists(nd, lambda x: x["_ref"].try_cast("bigint").isNull())
    bad_member = F.exists(member, lambda x: x["_ref"].try_cast("bigint").isNull())
    version = F.col("p._version").try_cast("bigint")
    accepted = (F.col("root._corrupt_record").isNull() & F.col("p").isNotNull()
                & F.col("p._id").try_cast("bigint").isNotNull()
                & (F.col("p._version").isNull() | version.isNotNull())
                & ~bad_ref & ~bad_member)
    is_node = F.col("element_type") == "node"
    return parsed.select(
        "file_name", "line_no", "element_type",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.col("p._id").try_cast("bigint").alias("id"),
        version.alias("version"),
        F.col("p._changeset").try_cast("bigint").alias("changeset"),
        F.col("p._uid").try_cast("bigint").alias("uid"),
        F.col("p._user").alias("user_name"),
        F.col("p._timestamp").try_cast("timestamp").alias("ts"),
        F.when(is_node, F.col("p._lat").try_cast("double")).alias("lat"),
        F.when(is_node, F.col("p._lon").try_cast("double")).alias("lon"),
        F.transform(F.coalesce(F.col("p.tag"), F.array()),
                    lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v"))).alias("tags"),
        F.when(F.col("element_type") == "way", F.transform(nd, lambda x: x["_ref"].try_cast("bigint")))
        .otherwise(F.array().cast("array<bigint>")).alias("node_refs"),
        F.when(F.col("element_type") == "relation", F.transform(member, lambda m: F.struct(
            m["_type"].alias("type"), m["_ref"].try_cast("bigint").alias("ref"), m["_role"].alias("role"))))
        .otherwise(F.array().cast("array<struct<type:string,ref:bigint,role:string>>")).alias("members"),
    )


ACCEPTED_COLUMNS = ["file_name", "element_type", "id", "version", "lat", "lon", "tags", "node_refs", "members"]
REJECTED_COLUMNS = ["file_name", "line_no", "element_type"]


def ingest_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Assemble and parse: every element with its ``accepted`` flag."""
    return parse_elements(assemble_elements(lines, block_lines))
