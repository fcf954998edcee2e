"""Market reports over simulation results: generation-weighted zonal prices,
per-unit generation and revenue, technology mixes and the daily fuel profile.

All reports start from one plan: the selected series are broadcast (after a bounded
size check) and joined to the fact table, which is read once with only the needed
columns; the per-unit hourly pivot is a single hash aggregate with map-side partial
aggregation, so a hot data file or unit never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.calendar import DEFAULT_WEEKEND, day_of_week, peak_class, weekend_flag
from wattframe.operators.filters import select_series
from wattframe.operators.graph import map_to_zone, named_edges
from wattframe.operators.sizing import DIMENSION_ROWS, bounded_broadcast
from wattframe.operators.star import clean_facts, object_categories, star_join
from wattframe.sources.tables import Tables

GENERATION = "Generation"
PRICE_RECEIVED = "Price Received"
INSTALLED_CAPACITY = "Installed Capacity"
UNKNOWN_TECHNOLOGY = "Unknown"

# Fixed-point type for energy sums: exact and independent of summation order.
ENERGY_DECIMAL = "decimal(38,6)"

PROPERTY_COLUMNS = {GENERATION: "generation", PRICE_RECEIVED: "price_received",
                    INSTALLED_CAPACITY: "installed_capacity"}


def _safe_ratio(num, den):
    return F.when(den != 0, num / den)


def unit_facts(t: Tables, period_type: str = "Interval", phase: str = "ST",
               properties=(GENERATION, PRICE_RECEIVED, INSTALLED_CAPACITY),
               series_columns=("child_object_name",)) -> DataFrame:
    """Facts of the report's series with their property, series columns and start time."""
    series = select_series(t.series_keys, period_type, phase, properties).select(
        "series_id", "property_name", *series_columns)
    facts = clean_facts(t.result_values).select("series_id", "period_id", "value")
    return star_join(facts, series, t.periods.select("period_id", "start_date"))


def pivot_units(facts: DataFrame, keys: list[str], properties, more=()) -> DataFrame:
    """One row per ``keys`` with the maximum value of each property as a column, and
    ``more`` aggregates."""
    aggs = [F.max(F.when(F.col("property_name") == p, F.col("value"))).alias(PROPERTY_COLUMNS[p])
            for p in properties]
    return facts.groupBy(*keys).agg(*aggs, *more)


def unit_hourly(t: Tables, period_type: str = "Interval", phase: str = "ST",
                properties=(GENERATION, PRICE_RECEIVED)) -> DataFrame:
    """Per ``(name, start_date)``: maxima of the listed properties over samples and repeats."""
    facts = unit_facts(t, period_type, phase, properties)
    return (pivot_units(facts, ["child_object_name", "start_date"], properties)
            .withColumnRenamed("child_object_name", "name"))


def pivot_properties(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Generation, price received and installed capacity as columns per object,
    child category, parent category and hour."""
    props = (GENERATION, PRICE_RECEIVED, INSTALLED_CAPACITY)
    facts = unit_facts(t, period_type, phase, props,
                       ("child_object_name", "child_object_id", "parent_object_id"))
    cats = bounded_broadcast(object_categories(t.objects, t.categories), max_rows=DIMENSION_ROWS)
    facts = (facts
             .join(cats.select(F.col("object_id").alias("child_object_id"),
                               F.col("category_name").alias("child_category")),
                   "child_object_id", "left")
             .join(cats.select(F.col("object_id").alias("parent_object_id"),
                               F.col("category_name").alias("parent_category")),
                   "parent_object_id", "left"))
    return (pivot_units(facts, ["child_object_name", "child_category", "parent_category",
                                "start_date"], props)
            .withColumnRenamed("child_object_name", "object_name"))


def derive_revenue(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Hourly revenue estimate per unit: generation times received price."""
    return (pivot_properties(t, period_type, phase)
            .select("object_name", "child_category", "parent_category", "start_date",
                    "generation", "price_received",
                    (F.col("generation") * F.col("price_received")).alias("revenue_est")))


def unit_zones(t: Tables) -> DataFrame:
    """``(unit, node, zone)`` from the model graph."""
    return map_to_zone(named_edges(t.memberships, t.objects, t.classes, t.collections))


def zonal_price_report(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Generation-weighted price per ``(date, zone)``.

    Each unit's hourly generation and received price (maxima over samples) are
    mapped to the regions of its nodes; a unit on two nodes counts once per node,
    and generation without a price still counts in the denominator.
    """
    units = unit_hourly(t, period_type, phase, (GENERATION, PRICE_RECEIVED))
    zones = bounded_broadcast(unit_zones(t).select(F.col("unit").alias("name"), "zone"),
                              max_rows=DIMENSION_ROWS)
    return zone_report(units, zones)


def zone_report(units: DataFrame, zones: DataFrame) -> DataFrame:
    """Per ``(date, zone)`` from unit-hour rows ``(name, start_date, generation,
    price_received)`` and the ``(name, zone)`` map: summed generation, summed
    revenue and their ratio, null where generation sums to 0 or null."""
    rows = units.join(zones, "name")
    gen = F.sum("generation")
    rev = F.sum(F.col("generation") * F.col("price_received"))
    return (rows.groupBy(F.col("start_date").alias("date"), "zone")
            .agg(gen.alias("generation"), rev.alias("revenue_est"))
            .withColumn("lmp_dollar_per_mwh",
                        _safe_ratio(F.col("revenue_est"), F.col("generation"))))


def sorted_report(report: DataFrame) -> DataFrame:
    """The zonal price report ascending by date, then zone (binary string order)."""
    return report.orderBy(F.col("date").asc_nulls_last(), F.col("zone").asc_nulls_last())


def generation_by_unit(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Hourly generation per unit name, before any zone mapping."""
    return unit_hourly(t, period_type, phase, (GENERATION,)).select(
        "name", "start_date", "generation")


def unit_technologies(t: Tables) -> DataFrame:
    """``(object_id, category_name, technology)`` for every object: the category name
    looked up exactly in ``tech_lookup``; ``Unknown`` when absent; a category with k
    lookup rows gives k rows."""
    cats = object_categories(t.objects, t.categories)
    return lookup_technology(cats, t.tech_lookup)


def lookup_technology(with_category: DataFrame, tech_lookup: DataFrame) -> DataFrame:
    """Left join on the exact category name, defaulting the technology to ``Unknown``."""
    lookup = bounded_broadcast(tech_lookup.select("category_name", "technology"))
    return (with_category.join(lookup, "category_name", "left")
            .withColumn("technology",
                        F.coalesce(F.col("technology"), F.lit(UNKNOWN_TECHNOLOGY))))


def unit_generation_with_technology(t: Tables, period_type: str = "Interval",
                                    phase: str = "ST") -> DataFrame:
    """Per-unit hourly generation with each unit's technology (k rows for k lookup matches)."""
    facts = unit_facts(t, period_type, phase, (GENERATION,),
                       ("child_object_name", "child_object_id"))
    cats = bounded_broadcast(object_categories(t.objects, t.categories).withColumnRenamed(
        "object_id", "child_object_id"), max_rows=DIMENSION_ROWS)
    facts = facts.join(cats, "child_object_id", "left")
    hourly = (pivot_units(facts, ["child_object_name", "category_name", "start_date"],
                          (GENERATION,))
              .withColumnRenamed("child_object_name", "name"))
    return lookup_technology(hourly, t.tech_lookup)


def hourly_fuel_profile(t: Tables, day, period_type: str = "Interval",
                        phase: str = "ST") -> DataFrame:
    """Total generation per technology and hour of day for one calendar day."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    lo = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    rows = unit_generation_with_technology(t, period_type, phase).filter(
        (F.col("start_date") >= lo) & (F.col("start_date") < hi))
    return (rows.groupBy(F.hour("start_date").alias("hour"), F.col("technology").alias("fuel"))
            .agg(F.sum("generation").alias("generation")))


def technology_generation_mix(t: Tables, period_type: str = "Interval",
                              phase: str = "ST") -> DataFrame:
    """Daily generation per technology and the number of units contributing to it."""
    rows = unit_generation_with_technology(t, period_type, phase)
    return (rows.groupBy(F.to_date("start_date").alias("day"), "technology")
            .agg(F.sum("generation").alias("generation_mwh"),
                 F.count_distinct(F.when(F.col("generation").isNotNull(), F.col("name")))
                 .alias("units")))


def unit_revenue_report(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Revenue estimate per unit over the horizon, with the average price received."""
    units = unit_hourly(t, period_type, phase, (GENERATION, PRICE_RECEIVED))
    rev = F.col("generation") * F.col("price_received")
    return (units.groupBy("name")
            .agg(F.sum("generation").alias("generation"), F.sum(rev).alias("revenue_est"),
                 F.count(rev).alias("hours_priced"))
            .select("name", "generation", "revenue_est",
                    _safe_ratio(F.col("revenue_est"), F.col("generation")).alias("avg_price"),
                    "hours_priced"))


def capacity_factor_report(t: Tables, period_type: str = "Interval",
                           phase: str = "ST") -> DataFrame:
    """Per unit and calendar day: energy generated (sum of hourly generation, MWh),
    installed capacity (MW, the day's maximum), hours with a generation value, and
    the capacity factor ``energy / (capacity * hours)``; null where capacity is 0 or
    missing. Hourly values are maxima over samples and repeats, as in the price
    report; battery charging (negative generation) lowers the factor."""
    units = unit_hourly(t, period_type, phase, (GENERATION, INSTALLED_CAPACITY))
    # Energy is summed in fixed point (micro-MWh), so the total does not depend on the
    # order in which partitions are added.
    energy = F.sum(F.col("generation").cast(ENERGY_DECIMAL)).cast("double")
    daily = (units.groupBy("name", F.to_date("start_date").alias("day"))
             .agg(energy.alias("energy_mwh"),
                  F.max("installed_capacity").alias("capacity_mw"),
                  F.count("generation").alias("hours")))
    possible = F.col("capacity_mw") * F.col("hours")
    return daily.withColumn("capacity_factor",
                            F.when(possible > 0, F.col("energy_mwh") / possible))


def battery_energy_balance(t: Tables, period_type: str = "Interval",
                           phase: str = "ST") -> DataFrame:
    """Per battery and calendar day: energy charged (negative generation, as a positive
    MWh figure) and discharged, the generation-weighted price paid while charging and
    earned while discharging (over hours with a price), their spread, and the net
    revenue of the priced hours. Hourly values are maxima over samples and repeats,
    as in the price report."""
    props = (GENERATION, PRICE_RECEIVED)
    facts = unit_facts(t, period_type, phase, props, ("child_object_name", "child_class_name"))
    facts = facts.filter(F.col("child_class_name") == "Battery")
    hourly = (pivot_units(facts, ["child_object_name", "start_date"], props)
              .withColumnRenamed("child_object_name", "name"))
    g, p = F.col("generation"), F.col("price_received")
    charging, discharging = g < 0, g > 0
    priced = p.isNotNull()
    daily = hourly.groupBy("name", F.to_date("start_date").alias("day")).agg(
        F.sum(F.when(charging, -g)).alias("charged_mwh"),
        F.sum(F.when(discharging, g)).alias("discharged_mwh"),
        F.sum(F.when(charging & priced, -g * p)).alias("_cost"),
        F.sum(F.when(charging & priced, -g)).alias("_priced_charge"),
        F.sum(F.when(discharging & priced, g * p)).alias("_income"),
        F.sum(F.when(discharging & priced, g)).alias("_priced_discharge"),
        F.sum(g * p).alias("net_revenue"))
    charge_price = _safe_ratio(F.col("_cost"), F.col("_priced_charge"))
    discharge_price = _safe_ratio(F.col("_income"), F.col("_priced_discharge"))
    return daily.select("name", "day", F.coalesce("charged_mwh", F.lit(0.0)).alias("charged_mwh"),
                        F.coalesce("discharged_mwh", F.lit(0.0)).alias("discharged_mwh"),
                        charge_price.alias("charge_price"),
                        discharge_price.alias("discharge_price"),
                        (discharge_price - charge_price).alias("price_spread"),
                        "net_revenue")


def price_duration_curve(t: Tables, period_type: str = "Interval",
                         phase: str = "ST") -> DataFrame:
    """Per zone, its priced hours ranked from the highest generation-weighted price
    to the lowest (ties by time), with the share of hours priced at or above each
    one. A zone holds at most one row per period of the horizon, so each zone's
    ranking is a window over a bounded number of rows."""
    report = zonal_price_report(t, period_type, phase).filter(
        F.col("lmp_dollar_per_mwh").isNotNull())
    order = Window.partitionBy("zone").orderBy(F.col("lmp_dollar_per_mwh").desc(),
                                               F.col("date").asc())
    hours = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    ranked = report.select("zone", "date", "lmp_dollar_per_mwh",
                           F.row_number().over(order).alias("rank"), hours.alias("_n"))
    return ranked.select("zone", "date", "lmp_dollar_per_mwh", F.col("rank").cast("long"),
                         (100.0 * F.col("rank") / F.col("_n")).alias("exceedance_pct"))


def sample_spread_report(t: Tables, period_type: str = "Interval", phase: str = "ST",
                         mean_sample: str = "Mean") -> DataFrame:
    """Per unit, property and hour reported under more than one sample: the number of
    samples with a value, their minimum, maximum and spread (maximum minus minimum),
    and the value of the mean sample. These are the hours where the price report's
    maximum over samples differs from the mean sample's value."""
    # Only series that share their unit and property with another sample's can have such
    # hours. Facts move once, under a number that stands for unit and property.
    same = Window.partitionBy("child_object_name", "property_name")
    sample, named = F.col("sample_name"), F.count("sample_name").over(same)
    several = (F.coalesce(F.min(sample).over(same) != F.max(sample).over(same), F.lit(False))
               | ((named > 0) & (named < F.count(F.lit(1)).over(same))))
    series = (select_series(t.series_keys, period_type, phase)
              .select("series_id", "property_name", "child_object_name", "sample_name",
                      F.min("series_id").over(same).alias("group_id"), several.alias("several"))
              .filter("several"))
    facts = clean_facts(t.result_values).select("series_id", "period_id", "value")
    rows = star_join(facts, series.select("series_id", "group_id", "sample_name"),
                     t.periods.select("period_id", "start_date"))
    per_sample = (rows.repartition("group_id", "start_date").groupBy("group_id", "start_date", "sample_name")
                  .agg(F.max("value").alias("value")))
    spread = (per_sample.groupBy("group_id", "start_date")
              .agg(F.count("value").alias("samples"), F.min("value").alias("min_value"),
                   F.max("value").alias("max_value"),
                   F.max(F.when(sample == mean_sample, F.col("value"))).alias("mean_sample_value"))
              .filter(F.col("samples") > 1))
    groups = series.select("group_id", "child_object_name", "property_name").distinct()
    return spread.join(bounded_broadcast(groups), "group_id").select(
        F.col("child_object_name").alias("name"), "property_name", "start_date",
        "samples", "min_value", "max_value",
        (F.col("max_value") - F.col("min_value")).alias("spread"), "mean_sample_value")


def unit_start_count(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Per unit and calendar day: hours with generation, and start-ups, the hours whose
    generation is positive while the unit's previous hour is zero, negative or has
    no value. The previous hour is found by an equi-join on (unit, hour - 1 hour),
    so no unit's series is ever ordered in one task."""
    hourly = generation_by_unit(t, period_type, phase)
    previous = hourly.select("name", (F.col("start_date") + F.expr("INTERVAL 1 HOUR"))
                             .alias("start_date"), F.col("generation").alias("_prev"))
    flagged = hourly.join(previous, ["name", "start_date"], "left")
    start = (F.col("generation") > 0) & (F.col("_prev").isNull() | (F.col("_prev") <= 0))
    return (flagged.groupBy("name", F.to_date("start_date").alias("day"))
            .agg(F.count("generation").alias("hours_reported"),
                 F.count_if(start).alias("starts")))


def zonal_price_spread(t: Tables, period_type: str = "Interval", phase: str = "ST") -> DataFrame:
    """Per hour with at least one priced zone: the highest and lowest generation-weighted
    zonal price, the zones holding them (ties to the first zone name) and the spread
    between them, a sign of congestion between regions."""
    report = zonal_price_report(t, period_type, phase).filter(
        F.col("lmp_dollar_per_mwh").isNotNull())
    price, zone = F.col("lmp_dollar_per_mwh"), F.col("zone")
    return (report.groupBy("date")
            .agg(F.count(F.lit(1)).alias("zones"),
                 F.max(price).alias("max_price"),
                 F.min_by(zone, F.struct(-price, zone)).alias("max_zone"),
                 F.min(price).alias("min_price"),
                 F.min_by(zone, F.struct(price, zone)).alias("min_zone"))
            .withColumn("spread", F.col("max_price") - F.col("min_price")))


def zonal_price_by_peak(t: Tables, period_type: str = "Interval", phase: str = "ST",
                        weekend_days=DEFAULT_WEEKEND) -> DataFrame:
    """Daily zonal price split into peak and off-peak hours."""
    report = zonal_price_report(t, period_type, phase)
    return (report.groupBy(F.to_date("date").alias("day"), "zone",
                           peak_class(F.col("date"), weekend_days).alias("peak"))
            .agg(F.sum("generation").alias("generation"),
                 F.sum("revenue_est").alias("revenue_est"))
            .withColumn("lmp_dollar_per_mwh",
                        _safe_ratio(F.col("revenue_est"), F.col("generation"))))


def calendar_features(periods: DataFrame, weekend_days=DEFAULT_WEEKEND) -> DataFrame:
    """Hour, day of week (Sunday 0), weekend flag and peak class of each period start."""
    ts = F.col("start_date")
    return periods.select("period_id", F.hour(ts).alias("hour"),
                          day_of_week(ts).alias("day_of_week"),
                          weekend_flag(ts, weekend_days).alias("weekend"),
                          peak_class(ts, weekend_days).alias("peak"))


def lookup_with_default(t: Tables, unit_class_ids=(2, 3)) -> DataFrame:
    """Each generator and battery object with its technology, ``Unknown`` when absent."""
    objs = (t.objects.filter(F.col("class_id").isin(list(unit_class_ids)))
            .select("object_id", "name", "category_id")
            .join(bounded_broadcast(t.categories.select(
                "category_id", F.col("name").alias("category_name"))), "category_id", "left")
            .select("object_id", "name", "category_name"))
    return lookup_technology(objs, t.tech_lookup).select(
        "object_id", "name", "category_name", "technology")


BASE_MODEL = "Base 2024"


def compare_model_generation(t: Tables, base_model: str = BASE_MODEL,
                             period_type: str = "Interval", phase: str = "ST",
                             sample: str = "Mean") -> DataFrame:
    """Per unit and alternative model: accuracy of its hourly generation against the
    base model.

    One pass over the facts: each model's value is the maximum per (unit, hour, model),
    and the base model's is attached within each (unit, hour), however many models
    there are.
    """
    series = t.series_keys.filter(
        (F.col("property_name") == GENERATION) & (F.col("period_type_name") == period_type)
        & (F.col("phase_name") == phase) & (F.col("timeslice_name") == "All Periods")
        & (F.col("sample_name") == sample))
    series = series.select("series_id", F.col("child_object_name").alias("unit"),
                           F.col("model_name").alias("model"))
    units_models = series.select("unit", "model").distinct()
    base_units = units_models.filter(F.col("model") == base_model).select("unit")
    pairs = units_models.filter(F.col("model") != base_model).join(base_units, "unit", "left_semi")
    facts = clean_facts(t.result_values).select("series_id", "period_id", "value")
    joined = star_join(facts, series, t.periods.select("period_id", "start_date"))
    base = F.max(F.when(F.col("model") == base_model, F.col("b")))
    sides = (joined.groupBy("unit", "start_date", "model").agg(F.max("value").alias("b"))
             .withColumn("a", base.over(Window.partitionBy("unit", "start_date")))
             .filter(F.col("model") != base_model))
    both = sides.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    err = F.col("b") - F.col("a")
    metrics = both.groupBy("unit", "model").agg(
        F.count(F.lit(1)).alias("valid_points"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.max(F.abs(err)).alias("max_error"),
        F.avg(err).alias("mean_bias"), F.sum(err).alias("total_delta"))
    return (pairs.join(metrics, ["unit", "model"], "left")
            .select("unit", "model",
                    F.coalesce(F.col("valid_points"), F.lit(0)).cast("long").alias("valid_points"),
                    "mae", "rmse", "max_error", "mean_bias", "total_delta"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, root) -> DataFrame.
# ---------------------------------------------------------------------------

ZONAL_SCHEMA = ("date timestamp_ntz, zone string, generation double, revenue_est double, "
                "lmp_dollar_per_mwh double")
UNIT_GENERATION_SCHEMA = "name string, start_date timestamp_ntz, generation double"


def zonal_price_report_job(spark, root: str, output: str | None = None,
                           period_type: str = "Interval", phase: str = "ST"):
    """Write the zonal price report as CSV with a header, ordered by date then zone,
    and return the written report."""
    from wattframe.session import work_path
    from wattframe.sources.sinks import read_csv, write_csv
    report = sorted_report(zonal_price_report(Tables(spark, root), period_type, phase))
    path = output or work_path(spark, "zonal_price_report")
    write_csv(report, path)
    return read_csv(spark, path, ZONAL_SCHEMA)


def sorted_report_job(spark, root: str):
    """The zonal price report in its fixed order (date, then zone)."""
    return sorted_report(zonal_price_report(Tables(spark, root)))


def generation_by_unit_job(spark, root: str, output: str | None = None):
    """Write hourly generation per unit as CSV ordered by start time; return it."""
    from wattframe.session import work_path
    from wattframe.sources.sinks import read_csv, write_csv
    df = generation_by_unit(Tables(spark, root)).orderBy("start_date", "name")
    path = output or work_path(spark, "generation_by_unit")
    write_csv(df, path)
    return read_csv(spark, path, UNIT_GENERATION_SCHEMA)


# The fuel chart's day when none is given: the first full day of the horizon.
DEFAULT_PROFILE_DAY = "2024-01-02"


def hourly_fuel_profile_job(spark, root: str, day: str = DEFAULT_PROFILE_DAY):
    return hourly_fuel_profile(Tables(spark, root), day)


def technology_generation_mix_job(spark, root: str):
    return technology_generation_mix(Tables(spark, root))


def unit_revenue_report_job(spark, root: str):
    return unit_revenue_report(Tables(spark, root))


def capacity_factor_report_job(spark, root: str):
    return capacity_factor_report(Tables(spark, root))


def battery_energy_balance_job(spark, root: str):
    return battery_energy_balance(Tables(spark, root))


def price_duration_curve_job(spark, root: str):
    return price_duration_curve(Tables(spark, root))


def sample_spread_report_job(spark, root: str):
    return sample_spread_report(Tables(spark, root))


def unit_start_count_job(spark, root: str):
    return unit_start_count(Tables(spark, root))


def zonal_price_spread_job(spark, root: str):
    return zonal_price_spread(Tables(spark, root))


def pivot_properties_job(spark, root: str):
    return pivot_properties(Tables(spark, root))


def derive_revenue_job(spark, root: str):
    return derive_revenue(Tables(spark, root))


def zonal_price_by_peak_job(spark, root: str):
    return zonal_price_by_peak(Tables(spark, root))


def calendar_features_job(spark, root: str):
    return calendar_features(Tables(spark, root).periods)


def lookup_with_default_job(spark, root: str):
    return lookup_with_default(Tables(spark, root))


def compare_model_generation_job(spark, root: str):
    return compare_model_generation(Tables(spark, root))
