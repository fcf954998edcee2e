"""DuckDB SQL stating what the star-schema and model-graph jobs return, over views
named after the tables, with the jobs' default arguments."""

_VALUE = "CASE WHEN isnan(r.value) THEN NULL ELSE r.value END"

EXTRACT_RESULTS = f"""
SELECT s.phase_name, s.period_type_name, s.child_object_category_name AS category_name,
       s.child_object_name AS object_name, s.property_name, s.sample_name, p.start_date,
       {_VALUE} AS value, s.unit_value AS measure, s.model_name
FROM result_values r JOIN series_keys s USING (series_id) JOIN periods p USING (period_id)
WHERE lower(s.collection_name) IN ('generators', 'batteries')
  AND (lower(s.property_name) = 'generation' OR lower(s.property_name) LIKE 'price%')
"""

PROJECT_RESULTS = f"""
SELECT s.phase_name, s.period_type_name, s.child_object_category_name AS category_name,
       s.child_object_name AS object_name, s.property_name, s.sample_name, p.start_date,
       {_VALUE} AS value, s.unit_value AS measure, s.model_name
FROM result_values r JOIN series_keys s USING (series_id) JOIN periods p USING (period_id)
"""

STAR_JOIN = f"""
SELECT r.series_id, r.period_id, r.data_file_id, {_VALUE} AS value, s.child_object_name,
       s.property_name, s.period_type_name, p.start_date, p.end_date
FROM result_values r JOIN series_keys s USING (series_id) JOIN periods p USING (period_id)
"""

SEMI_JOIN_SERIES = f"""
SELECT r.series_id, r.period_id, {_VALUE} AS value, r.data_file_id
FROM result_values r
WHERE r.series_id IN (SELECT series_id FROM series_keys
                      WHERE property_name = 'Price' AND collection_name = 'Nodes')
"""

FILTER_VALUES = """
SELECT series_id, data_file_id, child_object_id, property_name, collection_name, unit_value,
       child_object_name
FROM series_keys
WHERE lower(collection_name) IN ('generators', 'batteries')
  AND lower(property_name) IN ('generation')
  AND (lower(unit_value) IN ('mw') OR unit_value IS NULL)
"""

FILTER_WILDCARD = r"""
SELECT series_id, child_object_name, property_name
FROM series_keys
WHERE lower(child_object_name) LIKE '%wind%' ESCAPE '\'
   OR lower(child_object_name) LIKE '_ar%' ESCAPE '\'
   OR lower(child_object_name) LIKE 'søndre sol%' ESCAPE '\'
"""

FILTER_DATE_RANGE = """
SELECT period_id, start_date, end_date FROM periods
WHERE CAST(start_date AS DATE) >= DATE '2024-01-08' AND CAST(end_date AS DATE) <= DATE '2024-01-14'
"""

SELECT_SERIES = """
SELECT series_id, data_file_id, child_object_id, parent_object_id, child_object_name,
       property_name, sample_name, model_name
FROM series_keys
WHERE period_type_name = 'Interval' AND phase_name = 'ST' AND timeslice_name = 'All Periods'
  AND property_name IN ('Generation', 'Price Received', 'Installed Capacity')
  AND parent_class_name = 'System' AND collection_name IN ('Generators', 'Batteries')
  AND child_class_name IN ('Generator', 'Battery')
"""

_NAMED_EDGES = """
SELECT pc.name AS parent_class, cc.name AS child_class, co.name AS collection,
       po.name AS parent_object, ch.name AS child_object
FROM memberships m
JOIN classes pc ON pc.class_id = m.parent_class_id
JOIN classes cc ON cc.class_id = m.child_class_id
JOIN collections co ON co.collection_id = m.collection_id
JOIN objects po ON po.object_id = m.parent_object_id
JOIN objects ch ON ch.object_id = m.child_object_id
"""

EXPORT_MEMBERSHIPS = _NAMED_EDGES

DISTINCT_EDGES = f"""
SELECT DISTINCT
  CASE WHEN parent_class IN ('Generator', 'Battery') AND child_class = 'Node' THEN 'unit_node'
       ELSE 'node_region' END AS kind,
  parent_object AS parent, child_object AS child
FROM ({_NAMED_EDGES})
WHERE (parent_class IN ('Generator', 'Battery') AND child_class = 'Node')
   OR (parent_class = 'Node' AND child_class = 'Region')
"""

MAP_TO_ZONE = f"""
WITH e AS ({_NAMED_EDGES}),
un AS (SELECT DISTINCT parent_object AS unit, child_object AS node FROM e
       WHERE parent_class IN ('Generator', 'Battery') AND child_class = 'Node'),
nz AS (SELECT DISTINCT parent_object AS node, child_object AS zone FROM e
       WHERE parent_class = 'Node' AND child_class = 'Region')
SELECT un.unit, un.node, nz.zone FROM un JOIN nz ON un.node = nz.node
"""

WRITE_REPORTED_PROPERTIES = """
WITH cat AS (SELECT o.object_id, c.name AS category_name
             FROM objects o LEFT JOIN categories c ON c.category_id = o.category_id)
SELECT s.series_id, s.data_file_id, s.child_object_name,
       cc.category_name AS child_object_category_name,
       pc.category_name AS parent_object_category_name, s.property_name
FROM series_keys s
LEFT JOIN cat cc ON cc.object_id = s.child_object_id
LEFT JOIN cat pc ON pc.object_id = s.parent_object_id
"""

TAG_RUN = """
SELECT period_id, start_date, end_date, 'sim-2024-base' AS simulation_id FROM periods
"""

RESOLVE_NAMES = """
WITH req(request, pos) AS (VALUES ('Generation', 1), ('price', 2), ('GENERATION', 3),
                                  ('Load', 4), ('Units Started', 5)),
first_spelling AS (SELECT arg_min(request, pos) AS request FROM req GROUP BY lower(request))
SELECT f.request, min(p.property_id) AS property_id
FROM first_spelling f JOIN property_names p ON lower(p.name) = lower(f.request)
GROUP BY f.request
"""

# Parquet round trip of the series dimension: every row and value unchanged.
WRITE_PARQUET = """
SELECT series_id, child_object_name, unit_value, property_name FROM series_keys
"""

# CSV round trip of the objects: every row and value unchanged, null stays null.
WRITE_CSV = """
SELECT object_id, class_id, category_id, name, description FROM objects
"""

# Unit results against node results: every series of either run, its points and changes.
DIFF_RESULT_RUNS = """
WITH k AS (
    SELECT DISTINCT 'a' AS run, series_id, child_object_id, property_name, phase_name,
           period_type_name, timeslice_name, sample_name, model_name FROM series_keys
    UNION ALL
    SELECT DISTINCT 'b', series_id, child_object_id, property_name, phase_name,
           period_type_name, timeslice_name, sample_name, model_name FROM node_series_keys),
f AS (
    SELECT 'a' AS run, series_id, period_id, CASE WHEN NOT isnan(value) THEN value END AS v FROM result_values
    UNION ALL
    SELECT 'b', series_id, period_id, CASE WHEN NOT isnan(value) THEN value END FROM node_result_values),
p AS (
    SELECT k.* EXCLUDE (run, series_id), f.period_id, max(f.v) FILTER (k.run = 'a') AS a,
           max(f.v) FILTER (k.run = 'b') AS b, bool_or(k.run = 'a') AS in_a, bool_or(k.run = 'b') AS in_b
    FROM k LEFT JOIN f ON f.run = k.run AND f.series_id = k.series_id GROUP BY ALL)
SELECT child_object_id, property_name, phase_name, period_type_name, timeslice_name, sample_name, model_name,
       CASE WHEN bool_or(in_a) AND bool_or(in_b) THEN 'common' WHEN bool_or(in_a) THEN 'removed'
            ELSE 'added' END AS status,
       count(a) AS points_a, count(b) AS points_b, count(b - a) AS points_both,
       count(*) FILTER (a <> b) AS points_changed, max(abs(b - a)) AS max_abs_diff, avg(b - a) AS mean_diff
FROM p GROUP BY ALL
"""
