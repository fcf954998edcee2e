"""Reports per region that join generation with demand, and capture prices.

Node results come from a second result folder (``node_result_values`` and
``node_series_keys``) over the same periods and model graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.graph import NODE_CLASS, REGION_CLASS
from wattframe.operators.sizing import DIMENSION_ROWS, bounded_broadcast
from wattframe.operators.star import clean_facts, object_categories, star_join
from wattframe.plans.market import (
    GENERATION, INSTALLED_CAPACITY, PRICE_RECEIVED, lookup_technology, pivot_units, unit_facts,
    unit_zones)
from wattframe.sources.tables import Tables


def node_regions(t: Tables) -> DataFrame:
    """Distinct ``(node_id, zone)``: the regions each node belongs to, where both exist."""
    ids = t.classes.select("class_id", "name")
    nodes = ids.filter(F.col("name") == NODE_CLASS).select(F.col("class_id").alias("parent_class_id"))
    regions = ids.filter(F.col("name") == REGION_CLASS).select(F.col("class_id").alias("child_class_id"))
    node = t.objects.select(F.col("object_id").alias("parent_object_id"))
    region = t.objects.select(F.col("object_id").alias("child_object_id"), F.col("name").alias("zone"))
    return (t.memberships.join(bounded_broadcast(nodes), "parent_class_id", "left_semi")
            .join(bounded_broadcast(regions), "child_class_id", "left_semi")
            .join(bounded_broadcast(node), "parent_object_id", "left_semi")
            .join(bounded_broadcast(region), "child_object_id")
            .select(F.col("parent_object_id").alias("node_id"), "zone").distinct())


def load_weighted_price(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """What consumers pay per ``(date, zone)``: node prices weighted by node load.

    Load without a price counts in the load but not in its cost.
    """
    series = t.node_series_keys.filter(
        (F.col("period_type_name") == period_type) & (F.col("phase_name") == phase)
        & (F.col("timeslice_name") == "All Periods") & (F.col("parent_class_name") == "System")
        & (F.col("collection_name") == "Nodes") & (F.col("child_class_name") == NODE_CLASS)
        & F.col("property_name").isin("Price", "Load"))
    series = series.select("series_id", "property_name", F.col("child_object_id").alias("node_id"))
    facts = clean_facts(t.node_result_values).select("series_id", "period_id", "value")
    of = lambda p: F.max(F.when(F.col("property_name") == p, F.col("value"))).alias(p.lower())
    nodes = (star_join(facts, series, t.periods.select("period_id", "start_date"))
             .groupBy("node_id", "start_date").agg(of("Price"), of("Load")))
    return (nodes.join(bounded_broadcast(node_regions(t), max_rows=DIMENSION_ROWS), "node_id")
            .groupBy(F.col("start_date").alias("date"), "zone")
            .agg(F.sum("load").alias("load"), F.sum(F.col("load") * F.col("price")).alias("load_cost"))
            .withColumn("lmp_dollar_per_mwh", F.when(F.col("load") != 0, F.col("load_cost") / F.col("load"))))


def regional_supply_balance(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Generation, load, installed capacity, net position and reserve margin per ``(date, zone)``
    with any generation, price or load. One scan of each fact table."""
    facts = unit_facts(t, period_type, phase, (GENERATION, PRICE_RECEIVED, INSTALLED_CAPACITY))
    of = lambda p: F.max(F.when(F.col("property_name") == p, F.col("value")))
    units = facts.groupBy(F.col("child_object_name").alias("name"), "start_date").agg(
        of(GENERATION).alias("generation"), of(INSTALLED_CAPACITY).alias("capacity"),
        F.max(F.col("property_name") != INSTALLED_CAPACITY).alias("reported"))
    zones = bounded_broadcast(unit_zones(t).select(F.col("unit").alias("name"), "zone"), max_rows=DIMENSION_ROWS)
    supply = units.join(zones, "name").groupBy(F.col("start_date").alias("date"), "zone").agg(
        F.sum("generation").alias("generation"), F.sum("capacity").alias("capacity"),
        F.max("reported").alias("reported"))
    demand = load_weighted_price(t, period_type, phase).select("date", "zone", "load", F.lit(True).alias("asked"))
    load, capacity = F.col("load"), F.col("capacity")
    return (supply.join(demand, ["date", "zone"], "full").filter(F.col("reported") | F.col("asked"))
            .select("date", "zone", "generation", "load", "capacity",
                    (F.col("generation") - load).alias("net_position"),
                    F.when(load > 0, (capacity - load) / load).alias("reserve_margin")))


def capture_price_report(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """What each technology earns per MWh in a region and month, against the region's
    average hourly price. Only unit-hours with a price and positive generation count."""
    props = (GENERATION, PRICE_RECEIVED)
    facts = unit_facts(t, period_type, phase, props, ("child_object_name", "child_object_id"))
    cats = bounded_broadcast(object_categories(t.objects, t.categories).withColumnRenamed(
        "object_id", "child_object_id"), max_rows=DIMENSION_ROWS)
    units = pivot_units(facts.join(cats, "child_object_id", "left"),
                        ["child_object_name", "category_name", "start_date"], props)
    units = units.filter((F.col("generation") > 0) & F.col("price_received").isNotNull())
    zones = bounded_broadcast(unit_zones(t).select(F.col("unit").alias("child_object_name"), "zone"),
                              max_rows=DIMENSION_ROWS)
    month = F.trunc("start_date", "month").alias("month")
    hourly = (units.join(zones, "child_object_name").groupBy("zone", "start_date", "category_name")
              .agg(F.sum("generation").alias("mwh"),
                   F.sum(F.col("generation") * F.col("price_received")).alias("earned")))
    prices = hourly.groupBy("zone", "start_date").agg((F.sum("earned") / F.sum("mwh")).alias("price"))
    base = prices.groupBy(month, "zone").agg(F.avg("price").alias("base_price"))
    captured = (lookup_technology(hourly, t.tech_lookup).groupBy(month, "zone", "technology")
                .agg(F.sum("mwh").alias("generation_mwh"), (F.sum("earned") / F.sum("mwh")).alias("capture_price")))
    return (captured.join(base, ["month", "zone"])
            .select("month", "zone", "technology", "generation_mwh", "capture_price", "base_price",
                    F.when(F.col("base_price") != 0, F.col("capture_price") / F.col("base_price"))
                    .alias("capture_rate")))


#: Length in seconds of the periods that each type of series reports.
PERIOD_SECONDS = {"Interval": 3_600, "Day": 86_400}


def audit_result_run(t: Tables) -> DataFrame:
    """Per series: periods expected, reported and missing, facts of other periods, repeated
    facts, periods with contradicting values, and facts without a value. Series without
    facts are listed too."""
    length = F.timestamp_diff("SECOND", F.col("start_date"), F.col("end_date"))
    kind = F.coalesce(*[F.when(length == s, F.lit(k)) for k, s in PERIOD_SECONDS.items()])
    periods = t.periods.select("period_id", kind.alias("kind"))
    series = t.series_keys.select("series_id", "period_type_name")
    each = clean_facts(t.result_values).groupBy("series_id", "period_id").agg(
        F.count(F.lit(1)).alias("facts"), F.count("value").alias("filled"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    facts, filled = F.col("facts"), F.col("filled")
    expected = F.coalesce(F.col("kind") == F.col("period_type_name"), F.lit(False))
    differ = (F.col("low") != F.col("high")) | ((filled > 0) & (filled < facts))
    found = (each.join(bounded_broadcast(series), "series_id").join(bounded_broadcast(periods), "period_id", "left")
             .groupBy("series_id").agg(
                 F.count_if(expected).alias("reported"),
                 F.sum(F.when(expected, 0).otherwise(facts)).alias("stray_rows"),
                 F.sum(facts - 1).alias("repeated_rows"), F.count_if(differ).alias("conflicts"),
                 F.sum(facts - filled).alias("empty_values")))
    due = periods.filter(F.col("kind").isNotNull()).groupBy(F.col("kind").alias("period_type_name")).agg(
        F.count(F.lit(1)).alias("expected"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (series.join(F.broadcast(due), "period_type_name", "left").join(found, "series_id", "left")
            .select("series_id", *map(count, ("expected", "reported", "stray_rows", "repeated_rows", "conflicts",
                                              "empty_values")))
            .select("series_id", "expected", "reported", (F.col("expected") - F.col("reported")).alias("missing"),
                    "stray_rows", "repeated_rows", "conflicts", "empty_values"))


def load_weighted_price_job(spark, root):
    return load_weighted_price(Tables(spark, root))


def regional_supply_balance_job(spark, root):
    return regional_supply_balance(Tables(spark, root))


def capture_price_report_job(spark, root):
    return capture_price_report(Tables(spark, root))


def audit_result_run_job(spark, root):
    return audit_result_run(Tables(spark, root))
