"""DuckDB SQL stating what the loading jobs return over the result tables."""

# Distinct facts (NaN as null, nulls equal) whose series and period both exist.
LOAD_RESULT_RUN = """
SELECT DISTINCT series_id, period_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       data_file_id
FROM result_values
WHERE series_id IN (SELECT series_id FROM series_keys)
  AND period_id IN (SELECT period_id FROM periods)
"""

# Every fact (repeats kept) naming an unknown series or period, with the reason.
QUARANTINE_ORPHAN_FACTS = """
SELECT series_id, period_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       data_file_id,
       CASE WHEN NOT known_series AND NOT known_period THEN 'unknown_series_and_period'
            WHEN NOT known_series THEN 'unknown_series' ELSE 'unknown_period' END AS reason
FROM (SELECT *, series_id IN (SELECT series_id FROM series_keys) AS known_series,
             period_id IN (SELECT period_id FROM periods) AS known_period
      FROM result_values)
WHERE NOT known_series OR NOT known_period
"""
