"""DuckDB SQL stating what the regional reports and the run audit return."""

from wattframe.plans.market_sql import _EDGES, _REPORT_SERIES, ZONAL_PRICE_REPORT

LOAD_WEIGHTED_PRICE = """
WITH n AS (
  SELECT s.child_object_id AS node, p.start_date,
         max(CASE WHEN NOT isnan(r.value) THEN r.value END) FILTER (WHERE s.property_name = 'Price') AS price,
         max(CASE WHEN NOT isnan(r.value) THEN r.value END) FILTER (WHERE s.property_name = 'Load') AS load
  FROM node_result_values r JOIN node_series_keys s USING (series_id) JOIN periods p USING (period_id)
  WHERE s.period_type_name = 'Interval' AND s.phase_name = 'ST' AND s.timeslice_name = 'All Periods'
    AND s.parent_class_name = 'System' AND s.collection_name = 'Nodes' AND s.child_class_name = 'Node'
    AND s.property_name IN ('Price', 'Load')
  GROUP BY ALL),
z AS (
  SELECT DISTINCT a.object_id AS node, b.name AS zone
  FROM memberships m JOIN classes pc ON pc.class_id = m.parent_class_id AND pc.name = 'Node'
  JOIN classes cc ON cc.class_id = m.child_class_id AND cc.name = 'Region'
  JOIN objects a ON a.object_id = m.parent_object_id JOIN objects b ON b.object_id = m.child_object_id)
SELECT start_date AS date, zone, sum(load) AS load, sum(load * price) AS load_cost,
       CASE WHEN sum(load) <> 0 THEN sum(load * price) / sum(load) END AS lmp_dollar_per_mwh
FROM n JOIN z USING (node) GROUP BY start_date, zone
"""

REGIONAL_SUPPLY_BALANCE = f"""
WITH g AS ({ZONAL_PRICE_REPORT}), l AS ({LOAD_WEIGHTED_PRICE}),
c AS (
  WITH {_REPORT_SERIES}, {_EDGES}
  SELECT start_date AS date, zone, sum(capacity) AS capacity
  FROM (SELECT name, start_date, max(value) AS capacity FROM f
        WHERE property_name = 'Installed Capacity' GROUP BY name, start_date) k
  JOIN uz ON uz.unit = k.name GROUP BY start_date, zone)
SELECT date, zone, g.generation, l.load, c.capacity, g.generation - l.load AS net_position,
       CASE WHEN l.load > 0 THEN (c.capacity - l.load) / l.load END AS reserve_margin
FROM g FULL JOIN l USING (date, zone) LEFT JOIN c USING (date, zone)
"""

CAPTURE_PRICE_REPORT = f"""
WITH {_REPORT_SERIES}, {_EDGES},
h AS (
  SELECT uz.zone, u.start_date, u.name, u.generation AS g, u.price AS p
  FROM u JOIN uz ON uz.unit = u.name WHERE u.generation > 0 AND u.price IS NOT NULL),
b AS (
  SELECT date_trunc('month', start_date) AS month, zone, avg(price) AS base_price
  FROM (SELECT zone, start_date, sum(g * p) / sum(g) AS price FROM h GROUP BY zone, start_date) x GROUP BY ALL),
k AS (
  SELECT DISTINCT f.name, f.child_object_id, c.name AS category
  FROM f LEFT JOIN objects o ON o.object_id = f.child_object_id LEFT JOIN categories c USING (category_id)),
q AS (
  SELECT date_trunc('month', h.start_date) AS month, h.zone, coalesce(t.technology, 'Unknown') AS technology,
         sum(g) AS generation_mwh, sum(g * p) / sum(g) AS capture_price
  FROM h JOIN k USING (name) LEFT JOIN tech_lookup t ON t.category_name = k.category GROUP BY ALL)
SELECT month::date AS month, zone, technology, generation_mwh, capture_price, base_price,
       CASE WHEN base_price <> 0 THEN capture_price / base_price END AS capture_rate
FROM q JOIN b USING (month, zone)
"""

AUDIT_RESULT_RUN = """
WITH p AS (
  SELECT period_id, CASE end_date - start_date WHEN INTERVAL 1 HOUR THEN 'Interval'
                    WHEN INTERVAL 24 HOUR THEN 'Day' END AS kind FROM periods),
r AS (
  SELECT series_id, period_id, count(*) AS n, count(v) AS filled, count(DISTINCT v) AS kinds
  FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM result_values) x GROUP BY ALL),
f AS (
  SELECT series_id, count(*) FILTER (WHERE ok) AS reported, coalesce(sum(n) FILTER (WHERE NOT ok), 0) AS stray,
         sum(n - 1) AS repeated, count(*) FILTER (WHERE kinds + (filled < n)::INT > 1) AS conflicts,
         sum(n - filled) AS empty
  FROM (SELECT r.*, coalesce(p.kind = s.period_type_name, false) AS ok
        FROM r JOIN series_keys s USING (series_id) LEFT JOIN p USING (period_id)) y GROUP BY series_id),
e AS (SELECT s.series_id, (SELECT count(*) FROM p WHERE kind = s.period_type_name) AS expected FROM series_keys s)
SELECT series_id, expected, coalesce(reported, 0) AS reported, expected - coalesce(reported, 0) AS missing,
       coalesce(stray, 0)::BIGINT AS stray_rows, coalesce(repeated, 0)::BIGINT AS repeated_rows,
       coalesce(conflicts, 0) AS conflicts, coalesce(empty, 0)::BIGINT AS empty_values
FROM e LEFT JOIN f USING (series_id)
"""
