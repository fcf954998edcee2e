"""The model graph: typed membership edges resolved to names, and the two-hop
unit -> node -> region mapping the price report walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.sizing import bounded_broadcast

UNIT_CLASSES = ("Generator", "Battery")
NODE_CLASS = "Node"
REGION_CLASS = "Region"


def named_edges(memberships: DataFrame, objects: DataFrame, classes: DataFrame,
                collections: DataFrame) -> DataFrame:
    """One row per membership whose five ids all resolve, with names instead of ids.

    Columns: parent_class, child_class, collection, parent_object, child_object.
    Edges with a dangling end drop (inner joins); rows are not deduplicated.
    """
    cls = bounded_broadcast(classes.select("class_id", F.col("name").alias("class_name")))
    col = bounded_broadcast(collections.select("collection_id",
                                               F.col("name").alias("collection")))
    obj = bounded_broadcast(objects.select("object_id", F.col("name").alias("object_name")))
    return (memberships
            .select("parent_class_id", "child_class_id", "collection_id",
                    "parent_object_id", "child_object_id")
            .join(cls.withColumnsRenamed({"class_id": "parent_class_id",
                                          "class_name": "parent_class"}), "parent_class_id")
            .join(cls.withColumnsRenamed({"class_id": "child_class_id",
                                          "class_name": "child_class"}), "child_class_id")
            .join(col, "collection_id")
            .join(obj.withColumnsRenamed({"object_id": "parent_object_id",
                                          "object_name": "parent_object"}), "parent_object_id")
            .join(obj.withColumnsRenamed({"object_id": "child_object_id",
                                          "object_name": "child_object"}), "child_object_id")
            .select("parent_class", "child_class", "collection", "parent_object",
                    "child_object"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(kind, parent, child)`` for unit-to-node and node-to-region edges."""
    kind = (F.when(F.col("parent_class").isin(list(UNIT_CLASSES))
                   & (F.col("child_class") == NODE_CLASS), F.lit("unit_node"))
            .when((F.col("parent_class") == NODE_CLASS)
                  & (F.col("child_class") == REGION_CLASS), F.lit("node_region")))
    return (edges.select(kind.alias("kind"), F.col("parent_object").alias("parent"),
                         F.col("child_object").alias("child"))
            .filter(F.col("kind").isNotNull())
            .distinct())


def map_to_zone(edges: DataFrame) -> DataFrame:
    """``(unit, node, zone)`` for each distinct unit-node pair and each region of that node.

    Units without a node or nodes without a region produce no rows; a unit on two
    nodes gives a row per node.
    """
    d = distinct_edges(edges)
    unit_node = d.filter(F.col("kind") == "unit_node").select(
        F.col("parent").alias("unit"), F.col("child").alias("node"))
    node_zone = d.filter(F.col("kind") == "node_region").select(
        F.col("parent").alias("node"), F.col("child").alias("zone"))
    return unit_node.join(bounded_broadcast(node_zone), "node").select("unit", "node", "zone")
