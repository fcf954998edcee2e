"""A hand-sized model: two generators on two nodes of one region, hourly results
for two hours, and the classes, collections and categories around them."""

from __future__ import annotations

import datetime as dt

from wattframe.sources.tables import TABLE_SCHEMAS

H0 = dt.datetime(2024, 1, 1, 0, 0)
H1 = dt.datetime(2024, 1, 1, 1, 0)
SATURDAY_NOON = dt.datetime(2024, 1, 13, 12, 0)


def _series(sid, obj_id, name, prop, category, **over):
    row = dict(series_id=sid, data_file_id=1, child_object_id=obj_id, parent_object_id=1,
               collection_name="Generators", child_class_name="Generator",
               parent_class_name="System", property_name=prop, phase_name="ST",
               period_type_name="Interval", timeslice_name="All Periods", sample_name="Mean",
               unit_value="MW", model_name="Base", child_object_name=name,
               child_object_category_name=category)
    row.update(over)
    return tuple(row.values())


def price_model() -> dict:
    """GenCoal1 reports generation 100, 120 and price received 50, 55; GenGas1 reports
    generation 80, 90 and no price. Both units feed ZoneA through their nodes."""
    s = TABLE_SCHEMAS
    return {
        "classes": ([(1, "System"), (2, "Generator"), (3, "Battery"), (4, "Node"), (5, "Region")],
                    s["classes"]),
        "collections": ([(10, "Generators", 1, 2), (11, "Nodes", 2, 4), (12, "Region", 4, 5)],
                        s["collections"]),
        "categories": ([(1, "CoalCat"), (2, "GasCat"), (3, "RenCat"), (9, "-")], s["categories"]),
        "objects": ([(1, 1, 99, "System", None), (10, 2, 1, "GenCoal1", None),
                     (20, 2, 2, "GenGas1", "gas unit"), (30, 4, 9, "Node1", None),
                     (31, 4, 9, "Node2", None), (40, 5, 9, "ZoneA", None)], s["objects"]),
        "memberships": ([(1, 2, 4, 11, 10, 30), (2, 2, 4, 11, 20, 31), (3, 4, 5, 12, 30, 40),
                         (4, 4, 5, 12, 31, 40), (5, 1, 2, 10, 1, 10), (6, 1, 2, 10, 1, 20)],
                        s["memberships"]),
        "series_keys": ([_series(1, 10, "GenCoal1", "Generation", "CoalCat"),
                         _series(2, 20, "GenGas1", "Generation", "GasCat"),
                         _series(3, 10, "GenCoal1", "Price Received", "CoalCat", unit_value="$/MWh")],
                        s["series_keys"]),
        "periods": ([(100, H0, H1), (101, H1, H1 + dt.timedelta(hours=1))], s["periods"]),
        "result_values": ([(1, 100, 100.0, 1), (1, 101, 120.0, 1), (2, 100, 80.0, 1),
                           (2, 101, 90.0, 1), (3, 100, 50.0, 1), (3, 101, 55.0, 1)],
                          s["result_values"]),
        "tech_lookup": ([("CoalCat", "Coal"), ("GasCat", "Gas")], s["tech_lookup"]),
    }
