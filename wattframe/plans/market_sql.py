"""DuckDB SQL stating what the market reports return, over views named after the
tables. Tests run these beside the Spark jobs and compare the results."""

# Shared pieces: the report's series selection, facts with NaN as null, the per-unit
# hourly pivot, the named model-graph edges and the unit -> node -> zone mapping.
_REPORT_SERIES = """
sel AS (
  SELECT series_id, property_name, child_object_name, child_object_id, parent_object_id
  FROM series_keys
  WHERE period_type_name = 'Interval' AND phase_name = 'ST' AND timeslice_name = 'All Periods'
    AND property_name IN ('Generation', 'Price Received', 'Installed Capacity')
    AND parent_class_name = 'System' AND collection_name IN ('Generators', 'Batteries')
    AND child_class_name IN ('Generator', 'Battery')),
f AS (
  SELECT s.child_object_name AS name, s.child_object_id, s.parent_object_id, p.start_date,
         s.property_name, CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
  FROM result_values r JOIN sel s USING (series_id) JOIN periods p USING (period_id)),
u AS (
  SELECT name, start_date,
         max(value) FILTER (WHERE property_name = 'Generation') AS generation,
         max(value) FILTER (WHERE property_name = 'Price Received') AS price,
         count(*) FILTER (WHERE property_name IN ('Generation', 'Price Received')) AS n
  FROM f GROUP BY name, start_date)
"""

_EDGES = """
e AS (
  SELECT pc.name AS parent_class, cc.name AS child_class, co.name AS collection,
         po.name AS parent_object, ch.name AS child_object
  FROM memberships m
  JOIN classes pc ON pc.class_id = m.parent_class_id
  JOIN classes cc ON cc.class_id = m.child_class_id
  JOIN collections co ON co.collection_id = m.collection_id
  JOIN objects po ON po.object_id = m.parent_object_id
  JOIN objects ch ON ch.object_id = m.child_object_id),
un AS (SELECT DISTINCT parent_object AS unit, child_object AS node FROM e
       WHERE parent_class IN ('Generator', 'Battery') AND child_class = 'Node'),
nz AS (SELECT DISTINCT parent_object AS node, child_object AS zone FROM e
       WHERE parent_class = 'Node' AND child_class = 'Region'),
uz AS (SELECT un.unit, un.node, nz.zone FROM un JOIN nz ON un.node = nz.node)
"""

ZONAL_PRICE_REPORT = f"""
WITH {_REPORT_SERIES}, {_EDGES}
SELECT u.start_date AS date, uz.zone, sum(u.generation) AS generation,
       sum(u.generation * u.price) AS revenue_est,
       CASE WHEN sum(u.generation) <> 0
            THEN sum(u.generation * u.price) / sum(u.generation) END AS lmp_dollar_per_mwh
FROM u JOIN uz ON u.name = uz.unit
WHERE u.n > 0
GROUP BY u.start_date, uz.zone
ORDER BY date, zone
"""

GENERATION_BY_UNIT = f"""
WITH {_REPORT_SERIES}
SELECT name, start_date, max(value) AS generation
FROM f WHERE property_name = 'Generation'
GROUP BY name, start_date
"""

UNIT_REVENUE_REPORT = f"""
WITH {_REPORT_SERIES}
SELECT name, sum(generation) AS generation, sum(generation * price) AS revenue_est,
       CASE WHEN sum(generation) <> 0
            THEN sum(generation * price) / sum(generation) END AS avg_price,
       count(generation * price) AS hours_priced
FROM u WHERE n > 0 GROUP BY name
"""

_UNIT_TECH = f"""
WITH {_REPORT_SERIES},
cat AS (SELECT o.object_id, c.name AS category_name
        FROM objects o LEFT JOIN categories c ON c.category_id = o.category_id),
g AS (SELECT f.name, cat.category_name, f.start_date, max(f.value) AS generation
      FROM f LEFT JOIN cat ON cat.object_id = f.child_object_id
      WHERE f.property_name = 'Generation'
      GROUP BY f.name, cat.category_name, f.start_date),
gt AS (SELECT g.*, coalesce(t.technology, 'Unknown') AS technology
       FROM g LEFT JOIN tech_lookup t ON t.category_name = g.category_name)
"""

HOURLY_FUEL_PROFILE = _UNIT_TECH + """
SELECT CAST(hour(start_date) AS INTEGER) AS hour, technology AS fuel,
       sum(generation) AS generation
FROM gt
WHERE start_date >= TIMESTAMP '2024-01-02 00:00:00' AND start_date < TIMESTAMP '2024-01-03 00:00:00'
GROUP BY ALL
"""

TECHNOLOGY_GENERATION_MIX = _UNIT_TECH + """
SELECT CAST(start_date AS DATE) AS day, technology, sum(generation) AS generation_mwh,
       count(DISTINCT CASE WHEN generation IS NOT NULL THEN name END) AS units
FROM gt GROUP BY ALL
"""

PIVOT_PROPERTIES = f"""
WITH {_REPORT_SERIES},
cat AS (SELECT o.object_id, c.name AS category_name
        FROM objects o LEFT JOIN categories c ON c.category_id = o.category_id)
SELECT f.name AS object_name, cc.category_name AS child_category,
       pc.category_name AS parent_category, f.start_date,
       max(value) FILTER (WHERE property_name = 'Generation') AS generation,
       max(value) FILTER (WHERE property_name = 'Price Received') AS price_received,
       max(value) FILTER (WHERE property_name = 'Installed Capacity') AS installed_capacity
FROM f LEFT JOIN cat cc ON cc.object_id = f.child_object_id
       LEFT JOIN cat pc ON pc.object_id = f.parent_object_id
GROUP BY ALL
"""

DERIVE_REVENUE = f"""
SELECT object_name, child_category, parent_category, start_date, generation,
       price_received, generation * price_received AS revenue_est
FROM ({PIVOT_PROPERTIES})
"""

ZONAL_PRICE_BY_PEAK = f"""
SELECT CAST(date AS DATE) AS day, zone,
       CASE WHEN hour(date) BETWEEN 8 AND 23 AND dayofweek(date) NOT IN (0, 6)
            THEN 'peak' ELSE 'offpeak' END AS peak,
       sum(generation) AS generation, sum(revenue_est) AS revenue_est,
       CASE WHEN sum(generation) <> 0 THEN sum(revenue_est) / sum(generation) END
         AS lmp_dollar_per_mwh
FROM ({ZONAL_PRICE_REPORT}) GROUP BY ALL
"""

CALENDAR_FEATURES = """
SELECT period_id, CAST(hour(start_date) AS INTEGER) AS hour,
       CAST(dayofweek(start_date) AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(start_date) IN (0, 6) THEN 'yes' ELSE 'no' END AS weekend,
       CASE WHEN hour(start_date) BETWEEN 8 AND 23 AND dayofweek(start_date) NOT IN (0, 6)
            THEN 'peak' ELSE 'offpeak' END AS peak
FROM periods
"""

LOOKUP_WITH_DEFAULT = """
SELECT o.object_id, o.name, c.name AS category_name, coalesce(t.technology, 'Unknown') AS technology
FROM objects o
LEFT JOIN categories c ON c.category_id = o.category_id
LEFT JOIN tech_lookup t ON t.category_name = c.name
WHERE o.class_id IN (2, 3)
"""

COMPARE_MODEL_GENERATION = """
WITH s AS (
  SELECT series_id, child_object_name AS unit, model_name AS model FROM series_keys
  WHERE property_name = 'Generation' AND period_type_name = 'Interval' AND phase_name = 'ST'
    AND timeslice_name = 'All Periods' AND sample_name = 'Mean'),
h AS (
  SELECT s.unit, s.model, p.start_date,
         max(CASE WHEN isnan(r.value) THEN NULL ELSE r.value END) AS value
  FROM result_values r JOIN s USING (series_id) JOIN periods p USING (period_id)
  GROUP BY ALL),
pairs AS (
  SELECT DISTINCT unit, model FROM s
  WHERE model <> 'Base 2024' AND unit IN (SELECT unit FROM s WHERE model = 'Base 2024')),
m AS (
  SELECT c.unit, c.model, count(*) AS valid_points, avg(abs(c.value - b.value)) AS mae,
         sqrt(avg((c.value - b.value) ^ 2)) AS rmse, max(abs(c.value - b.value)) AS max_error,
         avg(c.value - b.value) AS mean_bias, sum(c.value - b.value) AS total_delta
  FROM h c JOIN h b ON b.unit = c.unit AND b.start_date = c.start_date AND b.model = 'Base 2024'
  WHERE c.model <> 'Base 2024' AND c.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY ALL)
SELECT pairs.unit, pairs.model, coalesce(m.valid_points, 0) AS valid_points, m.mae, m.rmse,
       m.max_error, m.mean_bias, m.total_delta
FROM pairs LEFT JOIN m ON m.unit = pairs.unit AND m.model = pairs.model
"""

CAPACITY_FACTOR_REPORT = f"""
WITH {_REPORT_SERIES},
h AS (
  SELECT name, start_date,
         max(value) FILTER (WHERE property_name = 'Generation') AS generation,
         max(value) FILTER (WHERE property_name = 'Installed Capacity') AS capacity
  FROM f WHERE property_name IN ('Generation', 'Installed Capacity')
  GROUP BY name, start_date),
d AS (
  SELECT name, CAST(start_date AS DATE) AS day,
         CAST(sum(CAST(generation AS DECIMAL(38, 6))) AS DOUBLE) AS energy_mwh,
         max(capacity) AS capacity_mw, count(generation) AS hours
  FROM h GROUP BY name, CAST(start_date AS DATE))
SELECT name, day, energy_mwh, capacity_mw, hours,
       CASE WHEN capacity_mw * hours > 0 THEN energy_mwh / (capacity_mw * hours) END
         AS capacity_factor
FROM d
"""

BATTERY_ENERGY_BALANCE = """
WITH f AS (
  SELECT s.child_object_name AS name, p.start_date, s.property_name,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
  FROM result_values r
  JOIN series_keys s USING (series_id)
  JOIN periods p USING (period_id)
  WHERE s.period_type_name = 'Interval' AND s.phase_name = 'ST'
    AND s.timeslice_name = 'All Periods' AND s.parent_class_name = 'System'
    AND s.collection_name IN ('Generators', 'Batteries') AND s.child_class_name = 'Battery'
    AND s.property_name IN ('Generation', 'Price Received')),
h AS (
  SELECT name, start_date,
         max(value) FILTER (WHERE property_name = 'Generation') AS g,
         max(value) FILTER (WHERE property_name = 'Price Received') AS p
  FROM f GROUP BY name, start_date),
d AS (
  SELECT name, CAST(start_date AS DATE) AS day,
         sum(-g) FILTER (WHERE g < 0) AS charged_mwh,
         sum(g) FILTER (WHERE g > 0) AS discharged_mwh,
         sum(-g * p) FILTER (WHERE g < 0 AND p IS NOT NULL) AS cost,
         sum(-g) FILTER (WHERE g < 0 AND p IS NOT NULL) AS priced_charge,
         sum(g * p) FILTER (WHERE g > 0 AND p IS NOT NULL) AS income,
         sum(g) FILTER (WHERE g > 0 AND p IS NOT NULL) AS priced_discharge,
         sum(g * p) AS net_revenue
  FROM h GROUP BY name, CAST(start_date AS DATE))
SELECT name, day, coalesce(charged_mwh, 0.0) AS charged_mwh,
       coalesce(discharged_mwh, 0.0) AS discharged_mwh,
       CASE WHEN priced_charge <> 0 THEN cost / priced_charge END AS charge_price,
       CASE WHEN priced_discharge <> 0 THEN income / priced_discharge END AS discharge_price,
       CASE WHEN priced_discharge <> 0 THEN income / priced_discharge END
         - CASE WHEN priced_charge <> 0 THEN cost / priced_charge END AS price_spread,
       net_revenue
FROM d
"""

PRICE_DURATION_CURVE = f"""
WITH z AS ({ZONAL_PRICE_REPORT.replace("ORDER BY date, zone", "")})
SELECT zone, date, lmp_dollar_per_mwh,
       row_number() OVER (PARTITION BY zone ORDER BY lmp_dollar_per_mwh DESC, date) AS rank,
       100.0 * row_number() OVER (PARTITION BY zone ORDER BY lmp_dollar_per_mwh DESC, date)
         / count(*) OVER (PARTITION BY zone) AS exceedance_pct
FROM z WHERE lmp_dollar_per_mwh IS NOT NULL
"""

SAMPLE_SPREAD_REPORT = """
WITH ps AS (
  SELECT s.child_object_name AS name, s.property_name, p.start_date, s.sample_name,
         max(CASE WHEN isnan(r.value) THEN NULL ELSE r.value END) AS value
  FROM result_values r
  JOIN series_keys s USING (series_id)
  JOIN periods p USING (period_id)
  WHERE s.period_type_name = 'Interval' AND s.phase_name = 'ST'
    AND s.timeslice_name = 'All Periods' AND s.parent_class_name = 'System'
    AND s.collection_name IN ('Generators', 'Batteries')
    AND s.child_class_name IN ('Generator', 'Battery')
    AND s.property_name IN ('Generation', 'Price Received', 'Installed Capacity')
  GROUP BY ALL)
SELECT name, property_name, start_date, count(value) AS samples, min(value) AS min_value,
       max(value) AS max_value, max(value) - min(value) AS spread,
       max(value) FILTER (WHERE sample_name = 'Mean') AS mean_sample_value
FROM ps GROUP BY name, property_name, start_date
HAVING count(value) > 1
"""

UNIT_START_COUNT = f"""
WITH h AS ({GENERATION_BY_UNIT}),
f AS (
  SELECT h.name, h.start_date, h.generation, prev.generation AS prev
  FROM h LEFT JOIN h AS prev
    ON prev.name = h.name AND prev.start_date + INTERVAL 1 HOUR = h.start_date)
SELECT name, CAST(start_date AS DATE) AS day, count(generation) AS hours_reported,
       count(*) FILTER (WHERE generation > 0 AND (prev IS NULL OR prev <= 0)) AS starts
FROM f GROUP BY name, CAST(start_date AS DATE)
"""

ZONAL_PRICE_SPREAD = f"""
WITH z AS ({ZONAL_PRICE_REPORT.replace("ORDER BY date, zone", "")})
SELECT date, count(*) AS zones, max(lmp_dollar_per_mwh) AS max_price,
       arg_min(zone, (-lmp_dollar_per_mwh, zone)) AS max_zone,
       min(lmp_dollar_per_mwh) AS min_price,
       arg_min(zone, (lmp_dollar_per_mwh, zone)) AS min_zone,
       max(lmp_dollar_per_mwh) - min(lmp_dollar_per_mwh) AS spread
FROM z WHERE lmp_dollar_per_mwh IS NOT NULL
GROUP BY date
"""
