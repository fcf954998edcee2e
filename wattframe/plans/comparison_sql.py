"""DuckDB SQL stating what the comparison jobs return, over a view named
``comparison_inputs``, with the jobs' default sources and arguments."""

# Written times in the accepted forms (whole trimmed text), else null.
_TS = r"""
CASE
  WHEN regexp_full_match(trim(time_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(trim(time_text), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim(time_text), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
    THEN try_strptime(trim(time_text), '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(trim(time_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
    THEN try_strptime(trim(time_text), '%Y-%m-%d %H:%M')
  WHEN regexp_full_match(trim(time_text), '\d{4}-\d{2}-\d{2}')
    THEN try_strptime(trim(time_text), '%Y-%m-%d')
  WHEN regexp_full_match(trim(time_text), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
    THEN try_strptime(trim(time_text), '%m/%d/%Y %H:%M')
  WHEN regexp_full_match(trim(time_text), '\d{1,2}/\d{1,2}/\d{4}')
    THEN try_strptime(trim(time_text), '%m/%d/%Y')
END
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_PREPARED = f"""
parsed AS (
  SELECT source_file, zone, CAST({_TS} AS TIMESTAMP) AS ts, row_no,
         {_nn('generation')} AS generation, {_nn('price')} AS price, {_nn('load')} AS load
  FROM comparison_inputs),
prep AS (
  SELECT source_file, zone, ts, row_no, generation, price, load FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, zone, ts ORDER BY row_no) AS rn
    FROM parsed WHERE ts IS NOT NULL)
  WHERE rn = 1)
"""

DEDUPE_TIMESTAMPS = f"""
WITH {_PREPARED}
SELECT source_file, zone, ts, row_no, generation, price, load FROM prep
"""

PARSE_TIMESTAMPS = f"""
SELECT source_file, row_no, CAST({_TS} AS TIMESTAMP) AS ts FROM comparison_inputs
"""

DROP_MISSING = f"""
SELECT source_file, row_no, zone, ts, generation, price, load FROM (
  SELECT source_file, row_no, zone, CAST({_TS} AS TIMESTAMP) AS ts,
         {_nn('generation')} AS generation, {_nn('price')} AS price, {_nn('load')} AS load
  FROM comparison_inputs)
WHERE ts IS NOT NULL AND zone IS NOT NULL AND generation IS NOT NULL AND price IS NOT NULL
  AND load IS NOT NULL
"""


def _finite(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


FINITE_OR_NULL = f"""
SELECT source_file, row_no, time_text, zone, {_finite('generation')} AS generation,
       {_finite('price')} AS price, {_finite('load')} AS load
FROM comparison_inputs
"""

_SRC = """
CASE source_file WHEN 'base_case.csv' THEN 1 WHEN 'scenario_high_gas.csv' THEN 2
                 WHEN 'scenario_low_hydro.xlsx' THEN 3 WHEN 'metered.json' THEN 4 END
"""

# Union alignment of the four sources per zone, twelve value columns.
_ALIGNED = f"""
src AS (SELECT *, {_SRC} AS k FROM prep),
al AS (
  SELECT zone, ts,
    max(generation) FILTER (WHERE k = 1) AS g1, max(price) FILTER (WHERE k = 1) AS p1,
    max(load) FILTER (WHERE k = 1) AS l1,
    max(generation) FILTER (WHERE k = 2) AS g2, max(price) FILTER (WHERE k = 2) AS p2,
    max(load) FILTER (WHERE k = 2) AS l2,
    max(generation) FILTER (WHERE k = 3) AS g3, max(price) FILTER (WHERE k = 3) AS p3,
    max(load) FILTER (WHERE k = 3) AS l3,
    max(generation) FILTER (WHERE k = 4) AS g4, max(price) FILTER (WHERE k = 4) AS p4,
    max(load) FILTER (WHERE k = 4) AS l4
  FROM src WHERE k IS NOT NULL GROUP BY zone, ts)
"""

ALIGN_SERIES = f"""
WITH {_PREPARED}, {_ALIGNED}
SELECT zone, ts, g1 AS generation_1, g2 AS generation_2, g3 AS generation_3,
       g4 AS generation_4
FROM al
"""

_TWO = """
two AS (
  SELECT zone, ts,
    max(generation) FILTER (WHERE source_file = '{a}') AS ga,
    max(price) FILTER (WHERE source_file = '{a}') AS pa,
    max(load) FILTER (WHERE source_file = '{a}') AS la,
    max(generation) FILTER (WHERE source_file = '{b}') AS gb,
    max(price) FILTER (WHERE source_file = '{b}') AS pb,
    max(load) FILTER (WHERE source_file = '{b}') AS lb
  FROM prep WHERE source_file IN ('{a}', '{b}') GROUP BY zone, ts)
"""

DIFF_COLUMNS = f"""
WITH {_PREPARED}, {_TWO.format(a='base_case.csv', b='scenario_high_gas.csv')}
SELECT zone, ts, gb - ga AS diff_generation, pb - pa AS diff_price, lb - la AS diff_load
FROM two
"""

CHANGED_ROWS = f"""
SELECT * FROM ({DIFF_COLUMNS})
WHERE coalesce(diff_generation <> 0, false) OR coalesce(diff_price <> 0, false)
   OR coalesce(diff_load <> 0, false)
"""

_LONG = """
lg AS (
  SELECT zone, ts, 'generation' AS measure, g1 AS v1, g2 AS v2, g3 AS v3, g4 AS v4 FROM al
  UNION ALL SELECT zone, ts, 'price', p1, p2, p3, p4 FROM al
  UNION ALL SELECT zone, ts, 'load', l1, l2, l3, l4 FROM al)
"""

COMPARE_SERIES_DIFFS = f"""
WITH {_PREPARED}, {_ALIGNED}, {_LONG},
d AS (
  SELECT zone, ts, measure, v1 AS value_1, v2 AS value_2, v3 AS value_3, v4 AS value_4,
         v2 - v1 AS diff_1_2, v3 - v1 AS diff_1_3, v4 - v1 AS diff_1_4,
         v3 - v2 AS diff_2_3, v4 - v2 AS diff_2_4, v4 - v3 AS diff_3_4
  FROM lg)
SELECT * FROM d
WHERE coalesce(diff_1_2 <> 0, false) OR coalesce(diff_1_3 <> 0, false)
   OR coalesce(diff_1_4 <> 0, false) OR coalesce(diff_2_3 <> 0, false)
   OR coalesce(diff_2_4 <> 0, false) OR coalesce(diff_3_4 <> 0, false)
"""


def _metrics(eps: str, degenerate: str) -> str:
    """Accuracy metrics over rows (a, b) of a grouped relation; a is the baseline."""
    return f"""
  count(b - a) AS valid_points,
  avg(abs(b - a)) AS mae, sqrt(avg((b - a) * (b - a))) AS rmse, max(abs(b - a)) AS max_error,
  avg(b - a) AS mean_bias,
  100 * avg(CASE WHEN a IS NOT NULL AND b IS NOT NULL AND abs(a) > {eps}
                 THEN abs((a - b) / a) END) AS mape,
  CASE WHEN count(b - a) = 0 THEN NULL
       WHEN count(b - a) < 2
         OR var_pop(CASE WHEN b IS NOT NULL THEN a END) = 0
         OR var_pop(CASE WHEN a IS NOT NULL THEN b END) = 0 THEN {degenerate}
       ELSE covar_pop(a, b) / sqrt(var_pop(CASE WHEN b IS NOT NULL THEN a END)
                                   * var_pop(CASE WHEN a IS NOT NULL THEN b END)) END
    AS correlation,
  CASE WHEN count(b - a) = 0 THEN NULL
       WHEN var_pop(CASE WHEN b IS NOT NULL THEN a END) = 0 THEN {degenerate}
       ELSE 1 - sum((b - a) * (b - a))
                / (var_pop(CASE WHEN b IS NOT NULL THEN a END) * count(b - a)) END AS r2
"""


_PAIRS = """
pr AS (
  SELECT zone, measure, 'base_case.csv' AS source_a, 'scenario_high_gas.csv' AS source_b,
         v1 AS a, v2 AS b FROM lg
  UNION ALL SELECT zone, measure, 'base_case.csv', 'scenario_low_hydro.xlsx', v1, v3 FROM lg
  UNION ALL SELECT zone, measure, 'base_case.csv', 'metered.json', v1, v4 FROM lg
  UNION ALL SELECT zone, measure, 'scenario_high_gas.csv', 'scenario_low_hydro.xlsx', v2, v3 FROM lg
  UNION ALL SELECT zone, measure, 'scenario_high_gas.csv', 'metered.json', v2, v4 FROM lg
  UNION ALL SELECT zone, measure, 'scenario_low_hydro.xlsx', 'metered.json', v3, v4 FROM lg)
"""

COMPARE_SERIES_SUMMARY = f"""
WITH {_PREPARED}, {_ALIGNED}, {_LONG}, {_PAIRS},
m AS (SELECT zone, source_a, source_b, measure, count(*) AS aligned,
             {_metrics('1e-6', '0.0')}
      FROM pr GROUP BY zone, source_a, source_b, measure)
SELECT zone, source_a, source_b, measure, valid_points, aligned - valid_points AS invalid_points,
       mae, rmse, max_error, mean_bias, mape, correlation, r2
FROM m
"""

COMPARISON_METRICS = f"""
WITH {_PREPARED}, {_TWO.format(a='base_case.csv', b='metered.json')},
lg AS (SELECT 'generation' AS measure, ga AS a, gb AS b FROM two
       UNION ALL SELECT 'price', pa, pb FROM two
       UNION ALL SELECT 'load', la, lb FROM two),
m AS (SELECT measure, count(*) AS aligned, {_metrics('1e-6', '0.0')} FROM lg GROUP BY measure)
SELECT measure, valid_points, aligned - valid_points AS invalid_points, mae, rmse, max_error,
       mean_bias, mape, correlation, r2
FROM m
"""

IDENTITY_CHECK = f"""
WITH {_PREPARED}, {_TWO.format(a='base_case.csv', b='scenario_high_gas.csv')},
lg AS (SELECT 'generation' AS measure, ga AS a, gb AS b FROM two
       UNION ALL SELECT 'price', pa, pb FROM two
       UNION ALL SELECT 'load', la, lb FROM two)
SELECT measure, count(*) AS aligned_rows,
       count(*) FILTER (WHERE a IS DISTINCT FROM b) AS differing_rows,
       100.0 * count(*) FILTER (WHERE a IS DISTINCT FROM b) / count(*) AS differing_pct,
       count(*) FILTER (WHERE a IS DISTINCT FROM b) = 0 AS identical
FROM lg GROUP BY measure
"""

LINEAR_FIT = f"""
WITH {_PREPARED}, {_TWO.format(a='base_case.csv', b='scenario_low_hydro.xlsx')},
v AS (SELECT zone, CASE WHEN gb IS NOT NULL THEN ga END AS a,
             CASE WHEN ga IS NOT NULL THEN gb END AS b FROM two)
SELECT zone, count(a) AS points,
       CASE WHEN count(a) >= 2 AND var_pop(a) > 0 THEN regr_slope(b, a) END AS slope,
       CASE WHEN count(a) >= 2 AND var_pop(a) > 0 THEN regr_intercept(b, a) END AS intercept
FROM v GROUP BY zone
"""

TIME_COVERAGE = f"""
WITH {_PREPARED}
SELECT source_file, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
FROM prep GROUP BY source_file
UNION ALL
SELECT 'aligned', min(ts), max(ts), count(*) FROM (SELECT DISTINCT zone, ts FROM prep)
"""

_MELTED = """
mel AS (
  SELECT source_file, zone, 'generation' AS measure, generation AS x FROM prep
  UNION ALL SELECT source_file, zone, 'price', price FROM prep
  UNION ALL SELECT source_file, zone, 'load', load FROM prep)
"""

DESCRIBE_SERIES = f"""
WITH {_PREPARED}, {_MELTED},
mom AS (SELECT source_file, zone, measure, avg(x) AS mu, stddev_samp(x) AS sd, count(x) AS n
        FROM mel GROUP BY ALL),
z AS (SELECT mel.*, mu, sd, n FROM mel JOIN mom USING (source_file, zone, measure))
SELECT source_file, zone, measure, count(x) AS count, avg(x) AS mean,
       quantile_cont(x, 0.5) AS median,
       CASE WHEN count(x) = 1 THEN 0.0 ELSE stddev_samp(x) END AS std,
       min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75,
       CASE WHEN count(x) < 3 THEN NULL WHEN any_value(sd) = 0 THEN 0.0
            ELSE any_value(n) / ((any_value(n) - 1) * (any_value(n) - 2))
                 * sum(power((x - mu) / sd, 3)) END AS skew,
       CASE WHEN count(x) < 4 THEN NULL WHEN any_value(sd) = 0 THEN 0.0
            ELSE any_value(n) * (any_value(n) + 1)
                 / ((any_value(n) - 1) * (any_value(n) - 2) * (any_value(n) - 3))
                 * sum(power((x - mu) / sd, 4))
                 - 3 * power(any_value(n) - 1, 2) / ((any_value(n) - 2) * (any_value(n) - 3))
       END AS kurtosis,
       count(*) - count(x) AS missing, 100.0 * (count(*) - count(x)) / count(*) AS missing_pct
FROM z GROUP BY source_file, zone, measure
"""

OUTLIERS_IQR = f"""
WITH {_PREPARED}, {_MELTED},
q AS (SELECT source_file, zone, measure, quantile_cont(x, 0.25) AS q25,
             quantile_cont(x, 0.75) AS q75 FROM mel GROUP BY ALL),
f AS (SELECT *, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper FROM q)
SELECT source_file, zone, measure, any_value(lower) AS lower, any_value(upper) AS upper,
       count(*) FILTER (WHERE x < lower OR x > upper) AS outliers
FROM mel JOIN f USING (source_file, zone, measure) GROUP BY source_file, zone, measure
"""

OUTLIERS_ZSCORE = f"""
WITH {_PREPARED}, {_MELTED},
m AS (SELECT source_file, zone, measure, avg(x) AS mean, stddev_samp(x) AS std
      FROM mel GROUP BY ALL)
SELECT source_file, zone, measure, any_value(mean) AS mean, any_value(std) AS std,
       count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS outliers
FROM mel JOIN m USING (source_file, zone, measure) GROUP BY source_file, zone, measure
"""

_STEPS = """
st AS (
  SELECT source_file, zone, ts,
         lag(ts) OVER (PARTITION BY source_file, zone ORDER BY ts) AS prev_ts
  FROM prep),
sd AS (SELECT source_file, zone, prev_ts, ts, date_diff('second', prev_ts, ts) AS step
       FROM st WHERE prev_ts IS NOT NULL),
cnt AS (SELECT source_file, zone, step, count(*) AS c FROM sd WHERE step > 0 GROUP BY ALL),
usual AS (SELECT source_file, zone, arg_max(step, c * 1e12 - step) AS step_seconds
          FROM cnt GROUP BY source_file, zone)
"""

INFER_FREQUENCY = f"""
WITH {_PREPARED}, {_STEPS}
SELECT k.source_file, k.zone, u.step_seconds,
       (SELECT count(*) FROM sd WHERE sd.source_file = k.source_file AND sd.zone = k.zone) AS steps
FROM (SELECT DISTINCT source_file, zone FROM prep) k
LEFT JOIN usual u ON u.source_file = k.source_file AND u.zone = k.zone
"""

DETECT_GAPS = f"""
WITH {_PREPARED}, {_STEPS}
SELECT sd.source_file, sd.zone, sd.prev_ts AS gap_start, sd.ts AS gap_end, sd.step AS gap_seconds
FROM sd JOIN usual u ON u.source_file = sd.source_file AND u.zone = sd.zone
WHERE sd.step > 3 * u.step_seconds
"""

_FILL_WINDOW = "PARTITION BY source_file, zone ORDER BY ts"

FORWARD_FILL = f"""
WITH {_PREPARED},
f AS (SELECT source_file, zone, ts,
        last_value(generation IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS generation,
        last_value(price IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
        last_value(load IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load
      FROM prep)
SELECT * FROM f WHERE generation IS NOT NULL AND price IS NOT NULL AND load IS NOT NULL
"""

BACKWARD_FILL = f"""
WITH {_PREPARED},
f AS (SELECT source_file, zone, ts,
        first_value(generation IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS generation,
        first_value(price IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price,
        first_value(load IGNORE NULLS) OVER (
          {_FILL_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS load
      FROM prep)
SELECT * FROM f WHERE generation IS NOT NULL AND price IS NOT NULL AND load IS NOT NULL
"""


def _interp(c: str) -> str:
    prev_v = (f"last_value({c} IGNORE NULLS) OVER ({_FILL_WINDOW} "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    prev_p = (f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER "
              f"({_FILL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    next_v = (f"first_value({c} IGNORE NULLS) OVER ({_FILL_WINDOW} "
              "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    next_p = (f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER "
              f"({_FILL_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {prev_v} IS NULL THEN NULL "
            f"WHEN {next_v} IS NULL THEN {prev_v} "
            f"ELSE {prev_v} + ({next_v} - {prev_v}) * (pos - {prev_p}) / ({next_p} - {prev_p}) END")


INTERPOLATE = f"""
WITH {_PREPARED},
ps AS (SELECT *, row_number() OVER ({_FILL_WINDOW}) AS pos FROM prep),
f AS (SELECT source_file, zone, ts, {_interp('generation')} AS generation,
             {_interp('price')} AS price, {_interp('load')} AS load FROM ps)
SELECT * FROM f WHERE generation IS NOT NULL AND price IS NOT NULL AND load IS NOT NULL
"""

DETECT_TIME_COLUMN = f"""
SELECT source_file,
       CASE WHEN count({_TS}) / count(*) > 0.7 THEN 'time_text' END AS time_column,
       CASE WHEN count({_TS}) / count(*) > 0.7 THEN count({_TS}) / count(*) END AS parse_rate
FROM comparison_inputs GROUP BY source_file
"""

SELECT_VALUE_COLUMNS = """
SELECT s.source_file, c."column", c.position
FROM (SELECT DISTINCT source_file FROM comparison_inputs) s,
     (VALUES ('generation', 1), ('price', 2), ('load', 3)) c("column", position)
"""

LABEL_VALUES = """
WITH n AS (SELECT DISTINCT source_file, {src} AS k FROM comparison_inputs)
SELECT n.source_file, c."column",
       CASE WHEN n.k = 2 AND c."column" = 'generation' THEN 'gen'
            WHEN n.k = 2 AND c."column" = 'load' THEN 'lmp'
            WHEN n.k = 2 THEN c."column"
            ELSE c."column" || '_' || n.k END AS label
FROM n, (VALUES ('generation'), ('price'), ('load')) c("column")
WHERE n.k IS NOT NULL
""".replace("{src}", _SRC)

PAIR_SERIES = """
WITH s(k) AS (VALUES (1), (2), (3), (4)),
     c("column") AS (VALUES ('generation'), ('price'), ('load'))
SELECT CAST(a.k AS INTEGER) AS source_a, c."column" AS column_a,
       CAST(b.k AS INTEGER) AS source_b, c."column" AS column_b
FROM s a JOIN s b ON a.k < b.k, c
"""

COMPARE_ALL_PAIRS = f"""
WITH {_PREPARED}, {_ALIGNED},
cols AS (
  SELECT zone, ts, u.name, u.ord, u.v FROM al,
  LATERAL (VALUES
    ('base_case.csv:generation', 1, g1), ('base_case.csv:price', 2, p1), ('base_case.csv:load', 3, l1),
    ('scenario_high_gas.csv:generation', 4, g2), ('scenario_high_gas.csv:price', 5, p2),
    ('scenario_high_gas.csv:load', 6, l2),
    ('scenario_low_hydro.xlsx:generation', 7, g3), ('scenario_low_hydro.xlsx:price', 8, p3),
    ('scenario_low_hydro.xlsx:load', 9, l3),
    ('metered.json:generation', 10, g4), ('metered.json:price', 11, p4),
    ('metered.json:load', 12, l4)) u(name, ord, v)),
pr AS (SELECT x.zone, x.name AS column_a, y.name AS column_b, x.v AS a, y.v AS b
       FROM cols x JOIN cols y ON x.zone = y.zone AND x.ts = y.ts AND x.ord < y.ord),
m AS (SELECT zone, column_a, column_b, {_metrics('1e-9', 'NULL')} FROM pr GROUP BY ALL)
SELECT zone, column_a, column_b, valid_points, round_even(mae, 4) AS mae,
       round_even(rmse, 4) AS rmse, round_even(max_error, 4) AS max_error,
       round_even(mean_bias, 4) AS mean_bias, round_even(mape, 4) AS mape,
       round_even(correlation, 4) AS correlation, round_even(r2, 4) AS r2
FROM m
"""

MISSING_PROFILE = f"""
WITH {_PREPARED}, {_ALIGNED},
w AS (SELECT zone, ts,
  {', '.join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in ['g1','p1','l1','g2','p2','l2','g3','p3','l3','g4','p4','l4'])}
  FROM al),
filled AS (SELECT * FROM w WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['g1','p1','l1','g2','p2','l2','g3','p3','l3','g4','p4','l4'])}),
before AS (
  SELECT source_file, 'generation' AS measure, count(*) - count(generation) AS before FROM prep GROUP BY 1
  UNION ALL SELECT source_file, 'price', count(*) - count(price) FROM prep GROUP BY 1
  UNION ALL SELECT source_file, 'load', count(*) - count(load) FROM prep GROUP BY 1),
{', '.join(f"""a{k} AS (SELECT '{src}' AS source_file, count(*) - count(g{k}) AS ng, count(*) - count(p{k}) AS np, count(*) - count(l{k}) AS nl FROM al)""" for k, src in [(1,'base_case.csv'),(2,'scenario_high_gas.csv'),(3,'scenario_low_hydro.xlsx'),(4,'metered.json')])},
aa AS (SELECT * FROM a1 UNION ALL SELECT * FROM a2 UNION ALL SELECT * FROM a3 UNION ALL SELECT * FROM a4),
after_align AS (
  SELECT source_file, 'generation' AS measure, ng AS after_align FROM aa
  UNION ALL SELECT source_file, 'price', np FROM aa
  UNION ALL SELECT source_file, 'load', nl FROM aa)
SELECT b.source_file, b.measure, b.before, a.after_align, 0 AS after_fill,
       (SELECT count(*) FROM al) - (SELECT count(*) FROM filled) AS rows_removed
FROM before b JOIN after_align a USING (source_file, measure)
"""
