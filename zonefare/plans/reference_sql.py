"""Reference SQL of the queries, for DuckDB over the same tables.

Each constant states in plain SQL what one query of ``zonefare.plans.queries``
returns, with the input tables registered as views under their names
(``trips_2023_01``..``03``, ``taxi_zones``, ``zone_scenarios``,
``segment_scenarios``). They are independent restatements used to test the
Spark jobs: exact quantiles come from DuckDB's ``quantile_cont``, the maximin
fold from ``list_reduce``. Double columns are rounded to six decimals, as the
queries round theirs. Queries whose result depends on a fitted model have no
SQL here; they are tested against a dense NumPy solution instead.
"""

from __future__ import annotations

# Stage CTEs, chained: raw -> valid -> bounds -> clean -> panel -> features.
# NaN becomes NULL through a text test: DuckDB's Parquet scan filters can let a
# NaN pass a comparison even behind isnan(), a string comparison is not pushed.
_RAW = """
raw_union AS (
    SELECT *, 'trips_2023_01' AS source_table FROM trips_2023_01
    UNION ALL BY NAME SELECT *, 'trips_2023_02' AS source_table FROM trips_2023_02
    UNION ALL BY NAME SELECT *, 'trips_2023_03' AS source_table FROM trips_2023_03
),
raw AS (
    SELECT
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        CAST(PULocationID AS INTEGER) AS PULocationID,
        CAST(DOLocationID AS INTEGER) AS DOLocationID,
        CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(trip_distance AS DOUBLE) END AS trip_distance,
        CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(fare_amount AS DOUBLE) END AS fare_amount,
        CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(total_amount AS DOUBLE) END AS total_amount,
        CAST(payment_type AS INTEGER) AS payment_type,
        TRY_CAST(trunc(CASE WHEN CAST(passenger_count AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(passenger_count AS DOUBLE) END) AS INTEGER) AS passenger_count,
        TRY_CAST(trunc(CASE WHEN CAST(RatecodeID AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END) AS INTEGER) AS RatecodeID,
        CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(tip_amount AS DOUBLE) END AS tip_amount,
        CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(tolls_amount AS DOUBLE) END AS tolls_amount,
        CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(congestion_surcharge AS DOUBLE) END AS congestion_surcharge,
        CASE WHEN CAST(airport_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(airport_fee AS DOUBLE) END AS airport_fee,
        source_table
    FROM raw_union
),
timed AS (
    SELECT *,
        CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 1e6 / 60.0 AS trip_duration_min
    FROM raw
)"""

_VALID = _RAW + """,
valid AS (
    SELECT *, fare_amount / trip_distance AS fare_per_mile
    FROM timed
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
      AND fare_amount > 0 AND total_amount > 0 AND trip_distance >= 0.5
      AND PULocationID IS NOT NULL
      AND trip_duration_min >= 1 AND trip_duration_min <= 180
),
bounds AS (
    SELECT quantile_cont(fare_per_mile, 0.01) AS p01,
           quantile_cont(fare_per_mile, 0.99) AS p99,
           count(fare_per_mile) AS n
    FROM valid
)"""

_CLEAN = _VALID + """,
clean AS (
    SELECT v.*,
        v.tpep_pickup_datetime AS pickup_datetime,
        v.tpep_dropoff_datetime AS dropoff_datetime,
        date_trunc('hour', v.tpep_pickup_datetime) AS pickup_hour,
        CAST(hour(v.tpep_pickup_datetime) AS INTEGER) AS hour,
        CAST(isodow(v.tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
        CASE WHEN isodow(v.tpep_pickup_datetime) - 1 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
        CASE WHEN hour(v.tpep_pickup_datetime) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS rush_hour
    FROM valid v, bounds b
    WHERE v.fare_per_mile >= b.p01 AND v.fare_per_mile <= b.p99
)"""

_PANEL = _CLEAN + """,
panel AS (
    SELECT pickup_hour, PULocationID,
        avg(fare_per_mile) AS avg_fare_per_mile,
        quantile_cont(fare_per_mile, 0.5) AS median_fare_per_mile,
        avg(trip_distance) AS avg_distance,
        avg(trip_duration_min) AS avg_duration_min,
        min(hour) AS hour, min(day_of_week) AS day_of_week,
        min(is_weekend) AS is_weekend, min(rush_hour) AS rush_hour,
        count(*) AS trips,
        avg(CASE WHEN payment_type = 2 THEN 1.0 ELSE 0.0 END) AS share_cash,
        avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS share_card,
        CASE WHEN count(*) < 10 THEN 1 ELSE 0 END AS low_trips_flag
    FROM clean
    GROUP BY pickup_hour, PULocationID
)"""

_FEATURES = _PANEL + """,
logged AS (
    SELECT *,
        ln(avg_fare_per_mile) AS log_price,
        avg_distance / (avg_duration_min / 60.0) AS avg_speed_mph
    FROM panel
),
split_cells AS (
    SELECT *,
        CASE WHEN avg_distance < 1e-3 THEN ln(1e-3) ELSE ln(avg_distance) END AS log_distance,
        CASE WHEN avg_duration_min < 1e-3 THEN ln(1e-3) ELSE ln(avg_duration_min) END AS log_duration,
        CASE WHEN avg_speed_mph < 1e-3 THEN ln(1e-3) ELSE ln(avg_speed_mph) END AS log_speed,
        CASE WHEN pickup_hour >= TIMESTAMP '2023-03-01 00:00:00' THEN 'holdout'
             WHEN trips >= 10 THEN 'train' END AS split
    FROM logged
    WHERE avg_speed_mph > 1 AND avg_speed_mph < 60
),
zh_means AS (
    SELECT PULocationID, hour, avg(log_price) AS mean_log_price, count(*) AS train_cells
    FROM split_cells WHERE split = 'train' GROUP BY PULocationID, hour
),
features AS (
    SELECT s.*,
        coalesce(s.log_price - m.mean_log_price, 0.0) AS log_price_zh,
        CAST(s.PULocationID AS VARCHAR) || '_' || CAST(s.hour AS VARCHAR) AS zone_hour
    FROM split_cells s LEFT JOIN zh_means m USING (PULocationID, hour)
    WHERE s.split IS NOT NULL
)"""

_GRID = """
grid AS (
    SELECT CAST(i AS INTEGER) AS factor_idx,
        CASE WHEN i = 20 THEN CAST(1.2 AS DOUBLE)
             ELSE CAST(0.8 AS DOUBLE) + CAST(i AS DOUBLE) * ((CAST(1.2 AS DOUBLE) - CAST(0.8 AS DOUBLE)) / 20.0) END AS factor
    FROM range(21) t(i)
)"""

_SEGMENT_POLICY = """
seg_scen AS (
    SELECT DISTINCT zone_seg, CAST(rush_seg AS INTEGER) AS rush_seg, CAST(eps_idx AS INTEGER) AS eps_idx, eps
    FROM segment_scenarios WHERE eps IS NOT NULL
),""" + _GRID + """,
seg_curves AS (
    SELECT s.zone_seg, s.rush_seg, s.eps_idx, s.eps, g.factor_idx, g.factor,
           pow(g.factor, 1.0 + s.eps) AS revenue_multiplier
    FROM seg_scen s CROSS JOIN grid g
),
seg_worst AS (
    SELECT zone_seg, rush_seg, factor_idx, min(factor) AS factor, min(revenue_multiplier) AS w
    FROM seg_curves GROUP BY zone_seg, rush_seg, factor_idx
),
seg_choice AS (
    SELECT zone_seg, rush_seg,
        list_reduce(list({'f': factor, 'w': w} ORDER BY factor_idx),
            lambda best, x: CASE WHEN x.w > best.w
                OR (abs(x.w - best.w) <= 1e-8 + 1e-5 * abs(best.w) AND abs(x.f - 1.0) < abs(best.f - 1.0))
                THEN x ELSE best END) AS best
    FROM seg_worst GROUP BY zone_seg, rush_seg
),
seg_policy AS (
    SELECT c.zone_seg, c.rush_seg,
        (SELECT string_agg(CAST(eps AS VARCHAR), ',' ORDER BY eps_idx) FROM seg_scen s
          WHERE s.zone_seg = c.zone_seg AND s.rush_seg = c.rush_seg) AS eps_list,
        c.best.f AS factor_robust, c.best.w AS worst_case_multiplier
    FROM seg_choice c
)"""

_ZONE_FACTORS = """
zone_scen AS (
    SELECT DISTINCT CAST(LocationID AS BIGINT) AS LocationID, CAST(rush_seg AS INTEGER) AS rush_seg,
        CAST(eps_idx AS INTEGER) AS eps_idx, eps
    FROM zone_scenarios WHERE eps IS NOT NULL AND NOT isnan(eps)
),
zone_curves AS (
    SELECT z.LocationID, z.rush_seg, g.factor_idx, g.factor, min(pow(g.factor, 1.0 + z.eps)) AS w
    FROM zone_scen z CROSS JOIN grid g
    GROUP BY z.LocationID, z.rush_seg, g.factor_idx, g.factor
),
zone_choice AS (
    SELECT LocationID, rush_seg,
        list_reduce(list({'f': factor, 'w': w} ORDER BY factor_idx),
            lambda best, x: CASE WHEN x.w > best.w
                OR (abs(x.w - best.w) <= 1e-8 + 1e-5 * abs(best.w) AND abs(x.f - 1.0) < abs(best.f - 1.0))
                THEN x ELSE best END) AS best
    FROM zone_curves GROUP BY LocationID, rush_seg
),
zone_text AS (
    SELECT LocationID, rush_seg, CAST(count(*) AS INTEGER) AS n_scenarios,
        string_agg(CAST(eps AS VARCHAR), ',' ORDER BY eps_idx) AS eps_list
    FROM zone_scen GROUP BY LocationID, rush_seg
),
zone_factors AS (
    SELECT t.LocationID, t.rush_seg, t.n_scenarios, t.eps_list,
        c.best.f AS factor_robust, c.best.w AS worst_case_multiplier
    FROM zone_text t JOIN zone_choice c USING (LocationID, rush_seg)
)"""

_POLICY = _FEATURES + """,
tiers AS (
    SELECT PULocationID, CAST(sum(trips) AS BIGINT) AS training_trips,
        CAST(row_number() OVER (ORDER BY sum(trips) DESC, PULocationID) AS INTEGER) AS zone_rank
    FROM features WHERE split = 'train' GROUP BY PULocationID
),
tiered AS (
    SELECT *, CASE WHEN zone_rank <= 30 THEN 'core' WHEN zone_rank <= 100 THEN 'mid' ELSE 'outer' END AS zone_seg
    FROM tiers
),
scoreable AS (
    SELECT * FROM features h
    WHERE h.split = 'holdout'
      AND h.zone_hour IN (SELECT zone_hour FROM features WHERE split = 'train')
),""" + _SEGMENT_POLICY + """,
cells AS (
    SELECT s.pickup_hour, s.PULocationID, s.trips, s.low_trips_flag, s.rush_hour,
        coalesce(t.zone_seg, 'outer') AS zone_seg, s.rush_hour AS rush_seg,
        p.factor_robust, p.worst_case_multiplier,
        (p.worst_case_multiplier - 1.0) * 100.0 AS worst_case_uplift_pct,
        CASE WHEN s.low_trips_flag = 0 AND s.trips >= 20 AND coalesce(t.zone_seg, 'outer') <> 'outer'
             THEN 1 ELSE 0 END AS recommend_flag
    FROM scoreable s
    LEFT JOIN tiered t USING (PULocationID)
    LEFT JOIN seg_policy p ON p.zone_seg = coalesce(t.zone_seg, 'outer') AND p.rush_seg = s.rush_hour
),
zone_pol AS (
    SELECT PULocationID,
        CASE WHEN sum(trips) > 0 THEN sum(factor_robust * trips) / sum(trips) END AS factor_zone_weighted,
        CASE WHEN sum(trips) > 0 THEN sum(worst_case_uplift_pct * trips) / sum(trips) END AS avg_worst_uplift_pct,
        CAST(sum(trips) AS BIGINT) AS total_trips,
        min(zone_seg) AS zone_seg
    FROM cells WHERE recommend_flag = 1 GROUP BY PULocationID
)"""

_TRIP_COLUMNS = (
    "tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, "
    "fare_amount, total_amount, payment_type, passenger_count, RatecodeID, tip_amount, "
    "tolls_amount, congestion_surcharge, airport_fee"
)
_PANEL_COLUMNS = (
    "pickup_hour, PULocationID, avg_fare_per_mile, median_fare_per_mile, avg_distance, "
    "avg_duration_min, hour, day_of_week, is_weekend, rush_hour, trips, share_cash, share_card, low_trips_flag"
)


MONTHLY_TRIPS_SQL = (f"WITH {_RAW}\nSELECT {_TRIP_COLUMNS}, source_table FROM raw")

LATE_ROWS_SQL = f"""WITH {_RAW}
SELECT source_table, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
    count(*) AS rows,
    CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) IN (DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01') AS in_window
FROM raw
WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> CASE source_table
    WHEN 'trips_2023_01' THEN DATE '2023-01-01' WHEN 'trips_2023_02' THEN DATE '2023-02-01'
    ELSE DATE '2023-03-01' END
GROUP BY ALL"""

REPEATED_RAW_ROWS_SQL = """
SELECT 'trips_2023_01' AS source_table, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_01)) AS distinct_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_01)) AS repeated_rows FROM trips_2023_01
UNION ALL
SELECT 'trips_2023_02', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_02)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_02)) FROM trips_2023_02
UNION ALL
SELECT 'trips_2023_03', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_03)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_2023_03)) FROM trips_2023_03"""

VALID_TRIPS_SQL = (
    f"WITH {_VALID}\nSELECT {_TRIP_COLUMNS}, source_table, trip_duration_min, fare_per_mile FROM valid"
)

TRIM_BOUNDS_SQL = (f"""WITH {_VALID}
SELECT b.p01, b.p99, b.n,
    (SELECT count(*) FROM valid v WHERE v.fare_per_mile >= b.p01 AND v.fare_per_mile <= b.p99) AS rows_within
FROM bounds b""")

QUALITY_FUNNEL_SQL = f"""WITH {_CLEAN},
base AS (
    SELECT * FROM timed
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
      AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0
      AND PULocationID IS NOT NULL AND trip_duration_min >= 1 AND trip_duration_min <= 180
)
SELECT 'rows_original' AS metric, (SELECT count(*) FROM raw) AS value
UNION ALL SELECT 'rows_after_base_rules', (SELECT count(*) FROM base)
UNION ALL SELECT 'rows_after_min_dist', (SELECT count(*) FROM valid)
UNION ALL SELECT 'rows_after_fpmile_clip', (SELECT count(*) FROM clean)"""

STREAM_QUALITY_FUNNEL_SQL = f"""SELECT * FROM ({QUALITY_FUNNEL_SQL}) q WHERE metric <> 'rows_after_fpmile_clip'"""

_CLEAN_COLUMNS = (
    f"{_TRIP_COLUMNS}, pickup_datetime, dropoff_datetime, trip_duration_min, pickup_hour, hour, "
    "day_of_week, is_weekend, rush_hour, fare_per_mile"
)
CLEAN_TRIPS_SQL = (
    f"WITH {_CLEAN}\nSELECT {_CLEAN_COLUMNS} FROM clean")
CLEAN_TRIPS_WITH_SOURCE_SQL = (
    f"WITH {_CLEAN}\nSELECT {_CLEAN_COLUMNS}, source_table FROM clean"
)

ZONE_MONTHLY_VOLUME_SQL = (f"""WITH {_CLEAN},
per AS (SELECT PULocationID, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
        FROM clean GROUP BY ALL)
SELECT PULocationID, month, trips, trips / sum(trips) OVER (PARTITION BY month) AS month_share FROM per""")

ZONE_PRICE_PROFILE_SQL = (f"""WITH {_CLEAN}
SELECT PULocationID, hour, count(*) AS trips, avg(fare_per_mile) AS avg_fare_per_mile,
    quantile_cont(fare_per_mile, 0.5) AS median_fare_per_mile
FROM clean GROUP BY PULocationID, hour""")

PAYMENT_MIX_SQL = (f"""WITH {_CLEAN},
m AS (SELECT PULocationID, count(*) AS trips,
        avg(CASE WHEN payment_type = 2 THEN 1.0 ELSE 0.0 END) AS share_cash,
        avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS share_card
      FROM clean GROUP BY PULocationID)
SELECT *, 1.0 - share_cash - share_card AS share_other FROM m""")

PANEL_SQL = (f"WITH {_PANEL}\nSELECT {_PANEL_COLUMNS} FROM panel")

ZONE_HOUR_COUNTS_SQL = f"""WITH {_VALID}
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, PULocationID, count(*) AS valid_trips
FROM valid GROUP BY ALL"""

PANEL_EXTENT_SQL = f"""WITH {_PANEL}
SELECT count(*) AS panel_rows, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour FROM panel"""

DESCRIBE_PANEL_TRIPS_SQL = (f"""WITH {_PANEL}
SELECT count(trips) AS count, avg(trips) AS mean, stddev_samp(trips) AS std, min(trips) AS min,
    quantile_cont(trips, 0.25) AS p25, quantile_cont(trips, 0.5) AS p50, quantile_cont(trips, 0.75) AS p75,
    max(trips) AS max
FROM panel""")


def _histogram_sql(value: str) -> str:
    return (f"""WITH {_PANEL},
vals AS (SELECT CAST({value} AS DOUBLE) AS v FROM panel WHERE {value} IS NOT NULL),
span AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin,
            s.lo + CAST(i AS DOUBLE) * (s.hi - s.lo) / 60.0 AS lower,
            CASE WHEN i = 59 THEN s.hi ELSE s.lo + CAST(i + 1 AS DOUBLE) * (s.hi - s.lo) / 60.0 END AS upper
         FROM range(60) t(i), span s)
SELECT b.bin, b.lower, b.upper,
    (SELECT count(*) FROM vals WHERE v >= b.lower AND (v < b.upper OR (b.bin = 59 AND v <= b.upper))) AS count
FROM bins b""")


AVG_PRICE_HISTOGRAM_SQL = _histogram_sql("avg_fare_per_mile")
TRIPS_HISTOGRAM_SQL = _histogram_sql("trips")

_HOURS = ", ".join(
    f"CAST(sum(CASE WHEN p.hour = {h} THEN p.trips END) AS BIGINT) AS h{h}" for h in range(24)
)
WEEKDAY_HOUR_HEATMAP_SQL = f"""WITH {_PANEL}
SELECT CAST(d.i AS INTEGER) AS day_of_week, {_HOURS}
FROM range(7) d(i) LEFT JOIN panel p ON p.day_of_week = d.i
GROUP BY d.i"""

ZONE_VOLUME_SQL = f"""WITH {_PANEL}
SELECT PULocationID, CAST(sum(trips) AS BIGINT) AS total_trips FROM panel GROUP BY PULocationID"""

TOP_ZONES_SQL = f"""WITH {_PANEL},
v AS (SELECT PULocationID, CAST(sum(trips) AS BIGINT) AS total_trips FROM panel GROUP BY PULocationID)
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, PULocationID) AS INTEGER) AS rank, PULocationID, total_trips
FROM v ORDER BY total_trips DESC, PULocationID LIMIT 15"""

BUSIEST_CELLS_SQL = (f"""WITH {_PANEL}
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_hour, PULocationID) AS INTEGER) AS rank,
    pickup_hour, PULocationID, trips, avg_fare_per_mile
FROM panel ORDER BY trips DESC, pickup_hour, PULocationID LIMIT 10""")

QUIETEST_CELLS_SQL = (f"""WITH {_PANEL}
SELECT CAST(row_number() OVER (ORDER BY trips, pickup_hour, PULocationID) AS INTEGER) AS rank,
    pickup_hour, PULocationID, trips, avg_fare_per_mile, low_trips_flag
FROM panel ORDER BY trips, pickup_hour, PULocationID LIMIT 10""")

HOURLY_CITYWIDE_DEMAND_SQL = f"""WITH {_PANEL}
SELECT pickup_hour, CAST(sum(trips) AS BIGINT) AS trips, count(*) AS active_zones,
    count(*) FILTER (WHERE low_trips_flag = 1) AS low_volume_zones
FROM panel GROUP BY pickup_hour"""

ZONE_ACTIVE_HOURS_SQL = f"""WITH {_PANEL}
SELECT PULocationID, count(*) AS active_hours, count(*) FILTER (WHERE low_trips_flag = 1) AS low_volume_hours,
    min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour
FROM panel GROUP BY PULocationID"""

MODEL_INPUT_FEATURES_SQL = (f"""WITH {_FEATURES}
SELECT {_PANEL_COLUMNS}, log_price, avg_speed_mph, log_distance, log_duration, log_speed,
    log_price_zh, zone_hour, split
FROM features""")

SPLIT_SUMMARY_SQL = f"""WITH {_PANEL},
labelled AS (
    SELECT trips,
        CASE WHEN NOT coalesce(avg_distance / (avg_duration_min / 60.0) > 1
                           AND avg_distance / (avg_duration_min / 60.0) < 60, false) THEN 'speed_dropped'
             WHEN pickup_hour >= TIMESTAMP '2023-03-01 00:00:00' THEN 'holdout'
             WHEN trips >= 10 THEN 'train' ELSE 'excluded' END AS split
    FROM panel
),
labels(split) AS (VALUES ('speed_dropped'), ('train'), ('holdout'), ('excluded'))
SELECT l.split, count(c.split) AS cells, CAST(coalesce(sum(c.trips), 0) AS BIGINT) AS trips
FROM labels l LEFT JOIN labelled c USING (split) GROUP BY l.split"""

ZONE_HOUR_PRICE_MEANS_SQL = (f"WITH {_FEATURES}\nSELECT PULocationID, hour, mean_log_price, train_cells FROM zh_means")

UNSEEN_HOLDOUT_COUNTS_SQL = f"""WITH {_FEATURES},
h AS (SELECT *,
        PULocationID IN (SELECT PULocationID FROM features WHERE split = 'train') AS zone_seen,
        zone_hour IN (SELECT zone_hour FROM features WHERE split = 'train') AS zh_seen
      FROM features WHERE split = 'holdout')
SELECT count(*) AS holdout_cells, count(*) FILTER (WHERE zone_seen) AS seen_zone_cells,
    count(*) FILTER (WHERE NOT zone_seen) AS unseen_zone_cells,
    count(*) FILTER (WHERE zh_seen) AS seen_zone_hour_cells,
    count(*) FILTER (WHERE NOT zh_seen) AS unseen_zone_hour_cells
FROM h"""

ZONE_TIERS_SQL = f"WITH {_POLICY}\nSELECT PULocationID, training_trips, zone_rank, zone_seg FROM tiered"

SCENARIO_CURVES_SQL = (f"""WITH {_SEGMENT_POLICY}
SELECT zone_seg, rush_seg, eps_idx, eps, factor_idx, factor, revenue_multiplier FROM seg_curves""")

SEGMENT_WORST_CURVE_SQL = (f"""WITH {_SEGMENT_POLICY}
SELECT zone_seg, rush_seg, factor_idx, factor, w AS worst_multiplier FROM seg_worst""")

SEGMENT_ROBUST_FACTORS_SQL = (f"WITH {_SEGMENT_POLICY}\nSELECT * FROM seg_policy")

ZONE_ROBUST_FACTORS_SQL = (f"WITH {_GRID}, {_ZONE_FACTORS}\nSELECT * FROM zone_factors")

CELL_RECOMMENDATIONS_SQL = (f"WITH {_POLICY}\nSELECT * FROM cells")

ZONE_POLICY_SQL = (f"WITH {_POLICY}\nSELECT * FROM zone_pol")

TOP_POLICY_ZONES_SQL = (f"""WITH {_POLICY}
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, PULocationID) AS INTEGER) AS rank, *
FROM zone_pol ORDER BY total_trips DESC, PULocationID LIMIT 10""")

RECOMMENDATION_COVERAGE_SQL = (f"""WITH {_POLICY}
SELECT count(*) AS cells, count(*) FILTER (WHERE recommend_flag = 1) AS recommended_cells,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE recommend_flag = 1) / count(*) END AS coverage_pct
FROM cells""")

FACTOR_DISTRIBUTION_SQL = (f"""WITH {_POLICY}
SELECT factor_robust, count(*) AS cells, count(*) / sum(count(*)) OVER () AS share
FROM cells WHERE recommend_flag = 1 GROUP BY factor_robust""")

SEGMENT_CELL_SUMMARY_SQL = (f"""WITH {_POLICY}
SELECT zone_seg, rush_seg, count(*) AS cells, count(*) FILTER (WHERE recommend_flag = 1) AS recommended_cells,
    CAST(sum(trips) AS BIGINT) AS trips,
    CAST(coalesce(sum(trips) FILTER (WHERE recommend_flag = 1), 0) AS BIGINT) AS recommended_trips,
    min(factor_robust) AS factor_robust
FROM cells GROUP BY zone_seg, rush_seg""")

BOROUGH_POLICY_SQL = (f"""WITH {_POLICY}
SELECT z.Borough, count(*) AS zones, CAST(sum(p.total_trips) AS BIGINT) AS total_trips,
    CASE WHEN sum(p.total_trips) > 0 THEN sum(p.factor_zone_weighted * p.total_trips) / sum(p.total_trips) END AS factor_weighted,
    CASE WHEN sum(p.total_trips) > 0 THEN sum(p.avg_worst_uplift_pct * p.total_trips) / sum(p.total_trips) END AS uplift_weighted
FROM zone_pol p LEFT JOIN taxi_zones z ON z.LocationID = p.PULocationID
GROUP BY z.Borough""")

ZONE_SCENARIO_POLICY_SQL = (f"""WITH {_POLICY}, {_ZONE_FACTORS},
rec AS (SELECT PULocationID, rush_seg, trips FROM cells WHERE recommend_flag = 1),
cov AS (SELECT r.PULocationID, r.trips, f.factor_robust AS f, f.worst_case_multiplier AS w
        FROM rec r JOIN zone_factors f ON f.LocationID = r.PULocationID AND f.rush_seg = r.rush_seg),
per AS (SELECT PULocationID,
            CASE WHEN sum(trips) > 0 THEN sum(f * trips) / sum(trips) END AS factor_zone_weighted,
            CASE WHEN sum(trips) > 0 THEN sum((w - 1.0) * 100.0 * trips) / sum(trips) END AS avg_worst_uplift_pct,
            CAST(sum(trips) AS BIGINT) AS total_trips
        FROM cov GROUP BY PULocationID),
allrec AS (SELECT PULocationID, sum(trips) AS rt FROM rec GROUP BY PULocationID)
SELECT p.*, CASE WHEN a.rt > 0 THEN p.total_trips / a.rt END AS covered_share
FROM per p JOIN allrec a USING (PULocationID)""")

RESUME_RUN_SQL = f"""WITH {_POLICY}
SELECT 'clean_trips' AS stage, (SELECT count(*) FROM clean) AS output_rows, 'done' AS status
UNION ALL SELECT 'panel', (SELECT count(*) FROM panel), 'done'
UNION ALL SELECT 'cell_policy', (SELECT count(*) FROM scoreable), 'done'"""

EXPORT_REPORTS_SQL = f"""WITH {_POLICY}
SELECT 'quality_report_step1' AS report, CAST(4 AS BIGINT) AS rows
UNION ALL SELECT 'hourly_zone_panel', (SELECT count(*) FROM panel)
UNION ALL SELECT 'glm_zonehour_fe_metrics', 1
UNION ALL SELECT 'pricing_policy_segments', (SELECT count(*) FROM seg_policy)
UNION ALL SELECT 'pricing_policy_granular', (SELECT count(*) FROM scoreable)
UNION ALL SELECT 'pricing_policy_zone_agg', (SELECT count(*) FROM zone_pol)
UNION ALL SELECT 'pricing_policy_sim_segment', (SELECT count(*) FROM seg_curves)"""


def _with_stands(ctes: str) -> str:
    """The same stages over the monthly trips and those from taxi stands."""
    return ctes.replace("),\nraw AS (", "    UNION ALL BY NAME SELECT *, 'stand_trips' AS source_table FROM stand_trips\n),\nraw AS (", 1)


TAXI_IDLE_TIME_SQL = f"""WITH {_with_stands(_CLEAN)},
dropoffs AS (SELECT DOLocationID AS zone, dropoff_datetime AS moment FROM clean WHERE DOLocationID IS NOT NULL),
matched AS (
    SELECT c.pickup_hour, c.PULocationID, (epoch_us(c.pickup_datetime) - epoch_us(d.moment)) / 6e7 AS idle
    FROM clean c ASOF LEFT JOIN dropoffs d ON c.PULocationID = d.zone AND c.pickup_datetime >= d.moment
)
SELECT pickup_hour, PULocationID, count(*) AS trips, count(idle) AS matched_trips,
    avg(idle) AS avg_idle_min, quantile_cont(idle, 0.5) AS median_idle_min
FROM matched GROUP BY ALL"""

TRIPS_IN_PROGRESS_SQL = f"""WITH {_with_stands(_CLEAN)},
hours AS (
    SELECT unnest(generate_series(min(date_trunc('hour', pickup_datetime)), max(dropoff_datetime), INTERVAL 1 HOUR)) AS hour_start FROM clean
),
moments AS (
    SELECT pickup_datetime AS moment FROM clean UNION SELECT dropoff_datetime FROM clean UNION SELECT hour_start FROM hours
),
begun AS (SELECT pickup_datetime AS moment, row_number() OVER (ORDER BY pickup_datetime) AS n FROM clean),
ended AS (SELECT dropoff_datetime AS moment, row_number() OVER (ORDER BY dropoff_datetime) AS n FROM clean),
last_begun AS (SELECT moment, max(n) AS n FROM begun GROUP BY moment),
last_ended AS (SELECT moment, max(n) AS n FROM ended GROUP BY moment),
running AS (
    SELECT m.moment, date_trunc('hour', m.moment) AS hour_start, coalesce(b.n, 0) - coalesce(e.n, 0) AS trips
    FROM moments m ASOF LEFT JOIN last_begun b ON m.moment >= b.moment ASOF LEFT JOIN last_ended e ON m.moment >= e.moment
),
shared AS (
    SELECT h.hour_start, sum(epoch_us(least(dropoff_datetime, h.hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_datetime, h.hour_start))) / 3.6e9 AS avg_trips
    FROM clean c JOIN hours h ON pickup_datetime < h.hour_start + INTERVAL 1 HOUR AND dropoff_datetime > h.hour_start
    GROUP BY h.hour_start
)
SELECT r.hour_start, max(trips) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at, any_value(avg_trips) AS avg_trips
FROM running r JOIN shared o ON r.hour_start = o.hour_start GROUP BY r.hour_start"""

SURGE_SPELLS_SQL = f"""WITH {_with_stands(_PANEL)},
busy AS (
    SELECT * FROM (SELECT *, sum(trips) OVER (PARTITION BY PULocationID) AS total FROM panel) WHERE 1440 * trips >= total
),
marked AS (
    SELECT *, CASE WHEN lag(pickup_hour) OVER (PARTITION BY PULocationID ORDER BY pickup_hour) = pickup_hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
    FROM busy
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY pickup_hour) AS spell FROM marked)
SELECT PULocationID, min(pickup_hour) AS spell_start, CAST(count(*) AS INTEGER) AS spell_hours, CAST(sum(trips) AS BIGINT) AS trips,
    max(trips) AS peak_trips, sum(avg_fare_per_mile * trips) / sum(trips) AS avg_fare_per_mile
FROM numbered GROUP BY PULocationID, spell"""

LIVE_ZONE_FORECAST_SQL = f"""WITH {_with_stands(_VALID)},
counts AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips FROM valid GROUP BY ALL),
wanted AS (
    SELECT PULocationID, unnest(generate_series(TIMESTAMP '2023-04-01 00:00', TIMESTAMP '2023-04-07 23:00', INTERVAL 1 HOUR)) AS forecast_hour
    FROM (SELECT DISTINCT PULocationID FROM counts)
),
weeks AS (SELECT k, 0.7::DOUBLE ** k AS weight FROM range(1, 13) t(k))
SELECT w.PULocationID, w.forecast_hour, sum(weight * coalesce(trips, 0)) / sum(weight) AS expected_trips
FROM wanted w CROSS JOIN weeks
LEFT JOIN counts c ON c.PULocationID = w.PULocationID AND c.hour = w.forecast_hour - to_days(CAST(7 * k AS INTEGER))
GROUP BY ALL"""
