"""Plain SQL statements of what some jobs compute, for checking the Spark jobs with DuckDB.

The statements read the tables as views under their own names. They state
the result, not the plan: no partitioning or broadcast concerns apply.
"""

from __future__ import annotations

# Text helpers: outer white space, a plain decimal number, the day-first
# date forms, and the cleaned six-digit pincode.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_COUNT = (
    "COALESCE(CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN CAST(" + _TRIM + " AS DOUBLE) END, 0.0)"
)
_DATE = (
    "CAST(CASE"
    " WHEN regexp_full_match(" + _TRIM + ", '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime(" + _TRIM + ", '%d-%m-%Y')"
    " WHEN regexp_full_match(" + _TRIM + ", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(" + _TRIM + ", '%d/%m/%Y')"
    " WHEN regexp_full_match(" + _TRIM + ", '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(" + _TRIM + ", '%Y-%m-%d')"
    " END AS DATE)"
)
_PIN = "regexp_replace(split_part({x}, '.', 1), '[^0-9]', '', 'g')"


def _count(x: str) -> str:
    return _COUNT.format(x=x)


def _date(x: str) -> str:
    return _DATE.format(x=x)


SCORED_ROWS_SQL = f"""
WITH raw AS (
  SELECT 'enrolment' AS feed, date, pincode,
         1.5 * {_count('age_0_5')} + 1.2 * {_count('age_5_17')} + 1.0 * {_count('age_18_greater')} AS score
  FROM enrolment_feed
  UNION ALL
  SELECT 'biometric', date, pincode, 1.5 * {_count('bio_age_5_17')} + 1.2 * {_count('bio_age_17_')}
  FROM biometric_feed
  UNION ALL
  SELECT 'demographic', date, pincode, 1.5 * {_count('demo_age_5_17')} + 1.2 * {_count('demo_age_17_')}
  FROM demographic_feed
)
SELECT feed, {_PIN.format(x='pincode')} AS pincode, strftime({_date('date')}, '%B') AS Month, CAST(score AS DOUBLE) AS score
FROM raw
WHERE regexp_full_match({_PIN.format(x='pincode')}, '[0-9]{{6}}') AND {_date('date')} IS NOT NULL
"""

MONTHLY_TOTALS_SQL = f"""
SELECT feed, pincode, Month, SUM(score) AS score, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM ({SCORED_ROWS_SQL}) s
GROUP BY feed, pincode, Month
"""

_LOADS_SQL = f"""
SELECT pincode, Month,
       SUM(CASE WHEN feed = 'enrolment' THEN score ELSE 0 END) AS Et,
       SUM(CASE WHEN feed = 'biometric' THEN score ELSE 0 END) AS Bt,
       SUM(CASE WHEN feed = 'demographic' THEN score ELSE 0 END) AS Dt,
       CAST(COUNT(*) AS BIGINT) AS Nt
FROM ({SCORED_ROWS_SQL}) s
GROUP BY pincode, Month
"""

_WEIGHT = (
    "CASE Month WHEN 'January' THEN 0.04 WHEN 'February' THEN 0.06 WHEN 'March' THEN 0.08 WHEN 'April' THEN 0.10"
    " WHEN 'May' THEN 0.13 WHEN 'June' THEN 0.18 WHEN 'July' THEN 0.24 WHEN 'August' THEN 0.32"
    " WHEN 'September' THEN 0.42 WHEN 'October' THEN 0.56 WHEN 'November' THEN 0.75 WHEN 'December' THEN 1.00"
    " ELSE 1.0 END"
)

SCORE_PINCODES_SQL = f"""
WITH ema AS (
  SELECT pincode,
         SUM((1.0 * Et + 1.2 * Dt + 1.5 * Bt) / (3.0 + CAST(Nt AS DOUBLE) / 3.0) * CAST({_WEIGHT} AS DOUBLE)) AS EMA_i
  FROM ({_LOADS_SQL}) l
  GROUP BY pincode
), stats AS (SELECT AVG(EMA_i) AS m, STDDEV_POP(EMA_i) AS sd FROM ema)
SELECT pincode, EMA_i,
       CASE WHEN sd > 1e-12 * ABS(m) THEN (EMA_i - m) / sd ELSE 0.0 END AS z_score
FROM ema, stats
"""

BUILD_GEO_MASTER_SQL = f"""
WITH o AS (
  SELECT row_no,
         NULLIF(regexp_replace(split_part({_TRIM.format(x='pincode')}, '.', 1), '^\\s+|\\s+$', '', 'g'), '') AS pincode,
         CASE WHEN lower({_TRIM.format(x='district')}) IN ('', 'na', 'n/a', 'null', 'nan', 'none', '<na>') THEN NULL ELSE district END AS district,
         CASE WHEN lower({_TRIM.format(x='statename')}) IN ('', 'na', 'n/a', 'null', 'nan', 'none', '<na>') THEN NULL ELSE statename END AS statename,
         CASE WHEN regexp_full_match({_TRIM.format(x='latitude')}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST({_TRIM.format(x='latitude')} AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match({_TRIM.format(x='longitude')}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST({_TRIM.format(x='longitude')} AS DOUBLE) END AS longitude
  FROM post_offices
), usable AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pincode ORDER BY row_no) AS rn
  FROM o
  WHERE pincode IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
)
SELECT pincode, district, statename, latitude, longitude FROM usable WHERE rn = 1
"""

_INDEXED_SQL = f"""
WITH m AS (
  SELECT s.pincode, s.EMA_i, s.z_score, g.district, g.statename AS state
  FROM ({SCORE_PINCODES_SQL}) s JOIN ({BUILD_GEO_MASTER_SQL}) g ON s.pincode = g.pincode
), mx AS (SELECT MAX(z_score) AS max_z FROM m)
SELECT m.*, CASE WHEN max_z <> 0 THEN z_score / max_z * 100 END AS Criticality_Index,
       CASE WHEN z_score >= 3 THEN 'Extreme' WHEN z_score >= 2 THEN 'Critical' WHEN z_score >= 1 THEN 'High'
            ELSE 'Moderate' END AS severity
FROM m, mx
"""

TOP_PINCODES_SQL = f"""
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY round(Criticality_Index, 9) DESC NULLS LAST, pincode) AS rank
  FROM ({_INDEXED_SQL}) i
)
SELECT CAST(rank AS BIGINT) AS rank, pincode, district, state, severity,
       round_even(Criticality_Index * 100, 0) / 100 AS Criticality_Index
FROM r WHERE rank <= 200
"""

SEVERITY_DISTRIBUTION_SQL = f"""
SELECT severity,
       CAST(CASE severity WHEN 'Extreme' THEN 1 WHEN 'Critical' THEN 2 WHEN 'High' THEN 3 ELSE 4 END AS INTEGER) AS band_order,
       CAST(COUNT(*) AS BIGINT) AS pincodes
FROM ({_INDEXED_SQL}) i GROUP BY severity
"""

DISTRICT_ROLLUP_SQL = f"""
SELECT district AS District, state AS State, SUM(EMA_i) AS Cumulative_EMA_Gap,
       AVG(Criticality_Index) AS Avg_Criticality, CAST(COUNT(*) AS BIGINT) AS Critical_Pincodes_Count
FROM ({_INDEXED_SQL}) i WHERE district IS NOT NULL AND state IS NOT NULL GROUP BY district, state
"""

NORMALIZE_PINCODE_SQL = f"""
WITH t AS (
  SELECT pincode AS raw_value FROM enrolment_feed UNION ALL SELECT pincode FROM biometric_feed
  UNION ALL SELECT pincode FROM demographic_feed
)
SELECT raw_value, {_PIN.format(x='raw_value')} AS pincode_clean,
       COALESCE(regexp_full_match({_PIN.format(x='raw_value')}, '[0-9]{{6}}'), false) AS is_valid,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM t GROUP BY raw_value
"""

PARSE_DAYFIRST_DATE_SQL = f"""
WITH t AS (
  SELECT date AS date_text FROM enrolment_feed UNION ALL SELECT date FROM biometric_feed
  UNION ALL SELECT date FROM demographic_feed
)
SELECT date_text, {_date('date_text')} AS date_value, CAST(COUNT(*) AS BIGINT) AS rows FROM t GROUP BY date_text
"""

_NUMBER = "CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(" + _TRIM + " AS DOUBLE) END"
_JOIN_KEY = "NULLIF(regexp_replace(split_part(" + _TRIM + ", '.', 1), '^\\s+|\\s+$', '', 'g'), '')"

CANONICAL_JOIN_KEY_SQL = f"""
SELECT pincode AS raw_value, {_JOIN_KEY.format(x='pincode')} AS join_key, CAST(COUNT(*) AS BIGINT) AS rows
FROM post_offices GROUP BY pincode
"""

COERCE_COORDS_SQL = f"""
WITH t AS (SELECT latitude AS raw_value FROM post_offices UNION ALL SELECT longitude FROM post_offices)
SELECT raw_value, {_NUMBER.format(x='raw_value')} AS coord_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM t GROUP BY raw_value
"""

DIRECTORY_QUALITY_SQL = f"""
WITH o AS (
  SELECT statename, {_JOIN_KEY.format(x='pincode')} AS k,
         {_NUMBER.format(x='latitude')} AS lat, {_NUMBER.format(x='longitude')} AS lon
  FROM post_offices
), c AS (
  SELECT statename, k, lat IS NULL OR lon IS NULL AS missing,
         lat IS NOT NULL AND lon IS NOT NULL AND (lat = 0 OR lon = 0) AS zero
  FROM o
)
SELECT statename, CAST(COUNT(*) AS BIGINT) AS offices,
       CAST(COUNT(*) FILTER (WHERE missing) AS BIGINT) AS missing_coords,
       CAST(COUNT(*) FILTER (WHERE zero) AS BIGINT) AS zero_coords,
       CAST(COUNT(*) FILTER (WHERE NOT missing AND NOT zero) AS BIGINT) AS usable,
       CAST(COUNT(DISTINCT k) AS BIGINT) AS pincodes,
       CAST(COUNT(DISTINCT k) FILTER (WHERE NOT missing AND NOT zero) AS BIGINT) AS pincodes_located
FROM c GROUP BY statename
"""

FEED_MONTH_VOLUME_SQL = f"""
WITH raw AS (
  SELECT 'enrolment' AS feed, date, pincode,
         1.5 * {_count('age_0_5')} + 1.2 * {_count('age_5_17')} + 1.0 * {_count('age_18_greater')} AS score
  FROM enrolment_feed
  UNION ALL
  SELECT 'biometric', date, pincode, 1.5 * {_count('bio_age_5_17')} + 1.2 * {_count('bio_age_17_')}
  FROM biometric_feed
  UNION ALL
  SELECT 'demographic', date, pincode, 1.5 * {_count('demo_age_5_17')} + 1.2 * {_count('demo_age_17_')}
  FROM demographic_feed
), s AS (
  SELECT feed, strftime({_date('date')}, '%Y-%m') AS year_month, {_PIN.format(x='pincode')} AS pincode, score
  FROM raw
  WHERE regexp_full_match({_PIN.format(x='pincode')}, '[0-9]{{6}}') AND {_date('date')} IS NOT NULL
)
SELECT feed, year_month, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(score) AS DOUBLE) AS score,
       CAST(COUNT(DISTINCT pincode) AS BIGINT) AS pincodes
FROM s GROUP BY feed, year_month
"""

STATE_BAND_COUNTS_SQL = f"""
SELECT state, severity, CAST(COUNT(*) AS BIGINT) AS pincodes FROM ({_INDEXED_SQL}) i GROUP BY state, severity
"""

PINCODE_MATCH_GAPS_SQL = f"""
WITH s AS ({SCORE_PINCODES_SQL}), g AS ({BUILD_GEO_MASTER_SQL})
SELECT s.pincode, 'scores_only' AS side, s.EMA_i, s.z_score FROM s WHERE s.pincode NOT IN (SELECT pincode FROM g)
UNION ALL
SELECT g.pincode, 'directory_only', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM g
WHERE g.pincode NOT IN (SELECT pincode FROM s)
"""

LOCATE_UNMATCHED_PINCODES_SQL = f"""
WITH s AS ({SCORE_PINCODES_SQL}), g AS ({BUILD_GEO_MASTER_SQL}),
c AS (SELECT *, CAST(pincode AS BIGINT) AS code FROM g WHERE regexp_full_match(pincode, '[0-9]{{6}}')),
u AS (SELECT *, CAST(pincode AS BIGINT) AS code FROM s WHERE pincode NOT IN (SELECT pincode FROM g)),
n AS (
  SELECT u.pincode, u.EMA_i, u.z_score, u.code, lo.pincode AS lower_pincode, hi.pincode AS higher_pincode,
         CASE WHEN lo.code IS NULL OR hi.code - u.code < u.code - lo.code THEN hi.code ELSE lo.code END AS nearest
  FROM u ASOF LEFT JOIN c lo ON u.code > lo.code ASOF LEFT JOIN c hi ON u.code < hi.code
)
SELECT n.pincode, n.EMA_i, n.z_score, lower_pincode, higher_pincode, c.pincode AS nearest_pincode,
       ABS(n.code - c.code) AS code_gap, c.district, c.statename AS state, c.latitude, c.longitude
FROM n LEFT JOIN c ON n.nearest = c.code
"""

APPLY_BASELINE_SCALER_SQL = f"""
WITH f AS (
  SELECT * FROM scaler_fits WHERE isfinite(mean_load) AND isfinite(sd_load) ORDER BY fitted_at DESC, fit_id DESC LIMIT 1
)
SELECT pincode, EMA_i, CASE WHEN sd_load > 1e-12 * ABS(mean_load) THEN (EMA_i - mean_load) / sd_load ELSE 0.0 END AS z_baseline, fit_id
FROM ({SCORE_PINCODES_SQL}) s, f
"""

_COUNT_COLUMNS = ["age_0_5", "age_5_17", "age_18_greater", "bio_age_5_17", "bio_age_17_", "demo_age_5_17", "demo_age_17_"]
_OWN_COUNTS = {
    "enrolment_feed": ["age_0_5", "age_5_17", "age_18_greater"],
    "biometric_feed": ["bio_age_5_17", "bio_age_17_"],
    "demographic_feed": ["demo_age_5_17", "demo_age_17_"],
}
_FEED_NAMES = {"enrolment_feed": "enrolment", "biometric_feed": "biometric", "demographic_feed": "demographic"}


def _all_rows() -> str:
    parts = []
    for table, own in _OWN_COUNTS.items():
        counts = ", ".join(c if c in own else f"CAST(NULL AS VARCHAR) AS {c}" for c in _COUNT_COLUMNS)
        parts.append(
            f"SELECT '{_FEED_NAMES[table]}' AS feed, source_file, row_no, received_at, date, state, district, pincode, {counts} FROM {table}"
        )
    return " UNION ALL ".join(parts)


UPSERT_FEED_DELIVERIES_SQL = f"""
SELECT feed, source_file, row_no, received_at, date, state, district, pincode, {", ".join(_COUNT_COLUMNS)}
FROM ({_all_rows()}) r
QUALIFY ROW_NUMBER() OVER (PARTITION BY feed, source_file, row_no ORDER BY received_at DESC) = 1
"""


def _scores_over(rows_sql: str, group: str = "") -> str:
    """EMA_i and z per pincode (and per `group` column) over tagged rows with a received_at."""
    g = f"{group}, " if group else ""
    weighted = {
        "enrolment": f"1.5 * {_count('age_0_5')} + 1.2 * {_count('age_5_17')} + 1.0 * {_count('age_18_greater')}",
        "biometric": f"1.5 * {_count('bio_age_5_17')} + 1.2 * {_count('bio_age_17_')}",
        "demographic": f"1.5 * {_count('demo_age_5_17')} + 1.2 * {_count('demo_age_17_')}",
    }
    score = "CASE feed " + " ".join(f"WHEN '{f}' THEN {e}" for f, e in weighted.items()) + " END"
    return f"""
WITH s AS (
  SELECT {g}feed, {_PIN.format(x='pincode')} AS pincode, strftime({_date('date')}, '%B') AS Month, CAST({score} AS DOUBLE) AS score
  FROM ({rows_sql}) r
  WHERE regexp_full_match({_PIN.format(x='pincode')}, '[0-9]{{6}}') AND {_date('date')} IS NOT NULL
), l AS (
  SELECT {g}pincode, Month,
         SUM(CASE WHEN feed = 'enrolment' THEN score ELSE 0 END) AS Et,
         SUM(CASE WHEN feed = 'biometric' THEN score ELSE 0 END) AS Bt,
         SUM(CASE WHEN feed = 'demographic' THEN score ELSE 0 END) AS Dt,
         COUNT(*) AS Nt
  FROM s GROUP BY {g}pincode, Month
), ema AS (
  SELECT {g}pincode,
         SUM((1.0 * Et + 1.2 * Dt + 1.5 * Bt) / (3.0 + CAST(Nt AS DOUBLE) / 3.0) * CAST({_WEIGHT} AS DOUBLE)) AS EMA_i
  FROM l GROUP BY {g}pincode
), st AS (SELECT {g}AVG(EMA_i) AS m, STDDEV_POP(EMA_i) AS sd FROM ema {"GROUP BY " + group if group else ""})
SELECT {"ema." + group + ", " if group else ""}pincode, EMA_i, CASE WHEN sd > 1e-12 * ABS(m) THEN (EMA_i - m) / sd ELSE 0.0 END AS z_score
FROM ema {"JOIN st USING (" + group + ")" if group else ", st"}
"""


_BASELINE_ROWS = f"SELECT * FROM ({_all_rows()}) a WHERE received_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'"

SCORE_PINCODES_DEDUPLICATED_SQL = _scores_over(UPSERT_FEED_DELIVERIES_SQL)

STANDARDIZE_AGAINST_BASELINE_SQL = f"""
WITH b AS ({_scores_over(_BASELINE_ROWS)}), c AS ({_scores_over(_all_rows())}),
st AS (SELECT AVG(EMA_i) AS m, STDDEV_POP(EMA_i) AS sd FROM b)
SELECT pincode, EMA_i, CASE WHEN sd > 1e-12 * ABS(m) THEN (EMA_i - m) / sd ELSE 0.0 END AS z_baseline FROM c, st
"""

_BAND = "CASE WHEN {z} >= 3 THEN 'Extreme' WHEN {z} >= 2 THEN 'Critical' WHEN {z} >= 1 THEN 'High' ELSE 'Moderate' END"

SEVERITY_TRANSITIONS_SQL = f"""
WITH b AS ({_scores_over(_BASELINE_ROWS)}), a AS ({_scores_over(_all_rows())})
SELECT COALESCE(b.pincode, a.pincode) AS pincode, b.z_score AS z_before, a.z_score AS z_after,
       CASE WHEN b.z_score IS NOT NULL THEN {_BAND.format(z='b.z_score')} END AS severity_before,
       CASE WHEN a.z_score IS NOT NULL THEN {_BAND.format(z='a.z_score')} END AS severity_after,
       (CASE WHEN b.z_score IS NOT NULL THEN {_BAND.format(z='b.z_score')} END)
         IS DISTINCT FROM (CASE WHEN a.z_score IS NOT NULL THEN {_BAND.format(z='a.z_score')} END) AS changed
FROM b FULL JOIN a ON b.pincode = a.pincode
"""

SCORES_AS_OF_WEEK_SQL = _scores_over(
    f"""SELECT c.as_of, r.* FROM ({_all_rows()}) r
        JOIN (SELECT TIMESTAMPTZ '2025-01-08 00:00:00+00' + to_days(CAST(7 * i AS INTEGER)) AS as_of FROM range(0, 61) t(i)) c
        ON r.received_at < c.as_of""",
    group="as_of",
)

_COMBINED_SQL = f"""
SELECT pincode, Month,
       SUM(CASE WHEN feed = 'enrolment' THEN score ELSE 0 END) AS Et,
       SUM(CASE WHEN feed = 'biometric' THEN score ELSE 0 END) AS Bt,
       SUM(CASE WHEN feed = 'demographic' THEN score ELSE 0 END) AS Dt,
       CAST(COUNT(*) FILTER (WHERE feed = 'enrolment') AS BIGINT) AS Count_E,
       CAST(COUNT(*) FILTER (WHERE feed = 'biometric') AS BIGINT) AS Count_B,
       CAST(COUNT(*) FILTER (WHERE feed = 'demographic') AS BIGINT) AS Count_D
FROM ({SCORED_ROWS_SQL}) s GROUP BY pincode, Month
"""

COMBINE_FEEDS_SQL = _COMBINED_SQL

TOTAL_ROW_COUNT_SQL = f"SELECT pincode, Month, Count_E + Count_B + Count_D AS Nt FROM ({_COMBINED_SQL}) c"

DAMPED_LOAD_SQL = f"""
SELECT pincode, Month, Et, Bt, Dt, Nt, (1.0 * Et + 1.2 * Dt + 1.5 * Bt) / (3.0 + CAST(Nt AS DOUBLE) / 3.0) AS raw_load_t
FROM ({_LOADS_SQL}) l
"""

MONTH_WEIGHT_SQL = f"""
SELECT pincode, Month, raw_load_t, CAST({_WEIGHT} AS DOUBLE) AS Wt, raw_load_t * CAST({_WEIGHT} AS DOUBLE) AS weighted_load
FROM ({DAMPED_LOAD_SQL}) d
"""

RECENCY_WEIGHTED_LOAD_SQL = f"SELECT pincode, SUM(weighted_load) AS EMA_i FROM ({MONTH_WEIGHT_SQL}) w GROUP BY pincode"

ATTACH_GEOGRAPHY_SQL = f"""
SELECT s.pincode, s.EMA_i, s.z_score, g.district, g.statename AS state, g.latitude, g.longitude
FROM ({SCORE_PINCODES_SQL}) s JOIN ({BUILD_GEO_MASTER_SQL}) g ON s.pincode = g.pincode
"""

CRITICALITY_INDEX_SQL = f"SELECT pincode, z_score, Criticality_Index FROM ({_INDEXED_SQL}) i"

ROUND_INDEX_SQL = f"""
SELECT pincode, Criticality_Index, round_even(Criticality_Index * 100, 0) / 100 AS index_rounded FROM ({_INDEXED_SQL}) i
"""

SEVERITY_BAND_SQL = f"SELECT pincode, z_score, {_BAND.format(z='z_score')} AS severity FROM ({SCORE_PINCODES_SQL}) s"

SERVICE_TIER_SQL = f"""
SELECT pincode, z_score,
       CAST(CASE WHEN z_score >= 3 THEN 4.0 WHEN z_score >= 2 THEN 3.0 WHEN z_score >= 1 THEN 2.0 ELSE 1.0 END AS DOUBLE) AS radius,
       CAST(CASE WHEN z_score >= 3 THEN 0.8 WHEN z_score >= 2 THEN 0.7 WHEN z_score >= 1 THEN 0.6 ELSE 0.4 END AS DOUBLE) AS opacity,
       CASE WHEN z_score >= 3 THEN '#ff0033' WHEN z_score >= 2 THEN '#ff6600' WHEN z_score >= 1 THEN '#ffff00' ELSE '#00ffff' END AS color,
       CASE WHEN z_score >= 3 THEN 'Underserved' WHEN z_score >= 2 THEN 'Moderately Served'
            WHEN z_score >= 1 THEN 'Adequately Served' ELSE 'Well Served' END AS label
FROM ({SCORE_PINCODES_SQL}) s
"""

FILTER_HIGH_IMPACT_SQL = f"""
SELECT pincode, district, state, severity, z_score FROM ({_INDEXED_SQL}) i WHERE severity IN ('Extreme', 'Critical')
"""

STATE_IMPACT_COUNTS_SQL = f"""
SELECT state, CAST(COUNT(*) AS BIGINT) AS pincodes FROM ({FILTER_HIGH_IMPACT_SQL}) h WHERE state IS NOT NULL GROUP BY state
"""

TOP_STATES_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY pincodes DESC, state) AS BIGINT) AS rank, state, pincodes
  FROM ({STATE_IMPACT_COUNTS_SQL}) c
) r WHERE rank <= 10
"""

TOP_DISTRICTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(Cumulative_EMA_Gap, 9) DESC, District, State) AS BIGINT) AS rank,
         District, State, Cumulative_EMA_Gap, Avg_Criticality, Critical_Pincodes_Count
  FROM ({DISTRICT_ROLLUP_SQL}) d
) r WHERE rank <= 15
"""

RANK_SCORES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(z_score, 9) DESC, pincode) AS BIGINT) AS rank, pincode, EMA_i, z_score
FROM ({SCORE_PINCODES_SQL}) s
"""

RUN_METRICS_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM post_offices) AS directory_rows_in,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({BUILD_GEO_MASTER_SQL}) g) AS geo_rows_out,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({SCORE_PINCODES_SQL}) s) AS pincodes_scored,
       (SELECT CAST(COALESCE(MAX(Nt), 0) AS BIGINT) FROM ({_LOADS_SQL}) l) AS max_nt,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({ATTACH_GEOGRAPHY_SQL}) a) AS rows_matched
"""

# Jobs whose doubles come from sums taken in a different order than a plain
# SQL aggregate (weekly increments added up), so a value can differ from the
# statement's in the last bits; compare them with a tolerance, not after rounding.
ORDER_SENSITIVE = {"scores_as_of_week"}

# Job name -> statement.
REFERENCE_SQL: dict[str, str] = {
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "score_pincodes": SCORE_PINCODES_SQL,
    "zscore": SCORE_PINCODES_SQL,
    "build_geo_master": BUILD_GEO_MASTER_SQL,
    "top_pincodes": TOP_PINCODES_SQL,
    "severity_distribution": SEVERITY_DISTRIBUTION_SQL,
    "district_rollup": DISTRICT_ROLLUP_SQL,
    "normalize_pincode": NORMALIZE_PINCODE_SQL,
    "parse_dayfirst_date": PARSE_DAYFIRST_DATE_SQL,
    "canonical_join_key": CANONICAL_JOIN_KEY_SQL,
    "coerce_coords": COERCE_COORDS_SQL,
    "directory_quality": DIRECTORY_QUALITY_SQL,
    "feed_month_volume": FEED_MONTH_VOLUME_SQL,
    "state_band_counts": STATE_BAND_COUNTS_SQL,
    "pincode_match_gaps": PINCODE_MATCH_GAPS_SQL,
    "locate_unmatched_pincodes": LOCATE_UNMATCHED_PINCODES_SQL,
    "apply_baseline_scaler": APPLY_BASELINE_SCALER_SQL,
    "upsert_feed_deliveries": UPSERT_FEED_DELIVERIES_SQL,
    "score_pincodes_deduplicated": SCORE_PINCODES_DEDUPLICATED_SQL,
    "standardize_against_baseline": STANDARDIZE_AGAINST_BASELINE_SQL,
    "severity_transitions": SEVERITY_TRANSITIONS_SQL,
    "scores_as_of_week": SCORES_AS_OF_WEEK_SQL,
    "combine_feeds": COMBINE_FEEDS_SQL,
    "total_row_count": TOTAL_ROW_COUNT_SQL,
    "damped_load": DAMPED_LOAD_SQL,
    "month_weight": MONTH_WEIGHT_SQL,
    "recency_weighted_load": RECENCY_WEIGHTED_LOAD_SQL,
    "attach_geography": ATTACH_GEOGRAPHY_SQL,
    "criticality_index": CRITICALITY_INDEX_SQL,
    "round_index": ROUND_INDEX_SQL,
    "severity_band": SEVERITY_BAND_SQL,
    "service_tier": SERVICE_TIER_SQL,
    "filter_high_impact": FILTER_HIGH_IMPACT_SQL,
    "state_impact_counts": STATE_IMPACT_COUNTS_SQL,
    "top_states": TOP_STATES_SQL,
    "top_districts": TOP_DISTRICTS_SQL,
    "rank_scores": RANK_SCORES_SQL,
    "run_metrics": RUN_METRICS_SQL,
}
