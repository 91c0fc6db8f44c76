"""Named queries of the study, each a function of ``(spark, folder)``.

``folder`` holds the input tables (``trips_2023_01..03``, ``taxi_zones``,
``zone_scenarios``, ``segment_scenarios``, one Parquet file each). Each query
runs the study on the whole tables and returns a DataFrame; jobs that store
tables write them below a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefare.config import DEFAULT
from zonefare.functions.quantiles import approx_quantiles
from zonefare.operators import (
    cleaning, demand_models, demand_shifts, dispersion, elasticity, evaluation, features, flows, occupancy, policy, price_sketches, profiling, scenarios, supply,
    uplift,
)
from zonefare.plans import jobs
from zonefare.plans.study import Study, StudyInputs
from zonefare.session import fresh_run_dir
from zonefare.sources.tables import read_table, write_table
from zonefare.sources.trips import schema_drift_report as _drift
from zonefare.streaming import trips_stream


log = logging.getLogger("zonefare")


def _store_report(report: DataFrame, label: str) -> None:
    """Store a fit report of one row, and log where it is and what it says."""
    path = f"{fresh_run_dir(report.sparkSession, label)}/fit_report"
    write_table(report, path)
    row = report.first()
    log.log(logging.INFO if row["converged"] else logging.WARNING, "fit report in %s: %s", path, row.asDict())


def _study(spark: SparkSession, folder: str, **kw) -> Study:
    return Study.from_folder(spark, folder, **kw)


def _study_with_stands(spark: SparkSession, folder: str, **kw) -> Study:
    return Study(spark, StudyInputs.from_folder(folder).with_stand_trips(folder), **kw)


# Ingest and cleaning ---------------------------------------------------------
def read_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).raw


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return _drift(spark, list(StudyInputs.from_folder(folder).trips))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    inputs = StudyInputs.from_folder(folder)
    study = Study(spark, inputs)
    months = {s.name: s.month for s in inputs.trips}
    return cleaning.late_rows_by_file(study.raw.select("source_table", "tpep_pickup_datetime"), months)


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for s in StudyInputs.from_folder(folder).trips:
        part = cleaning.repeated_rows(spark.read.parquet(s.path), s.name)
        out = part if out is None else out.unionByName(part)
    return out


def valid_trips_before_trim(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).valid


def fare_per_mile_trim_bounds(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    lower, upper, n = study.bounds
    within = study.valid.where(cleaning.within_bounds(lower, upper)).count()
    row = [(lower, upper, n, within)]
    return spark.createDataFrame(row, "p01 double, p99 double, n long, rows_within long")


def quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).quality_funnel()


def build_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_run_dir(spark, "clean")
    clean = jobs.build_clean_trips(spark, StudyInputs.from_folder(folder), out)
    return clean.drop("source_table")


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store every raw trip that cleaning rejects, with the rules it fails, to trace faults of a feed."""
    study = _study(spark, folder)
    lower, upper, _ = study.bounds
    table = f"{fresh_run_dir(spark, 'quarantine')}/rejected_trips"
    write_table(cleaning.rejected_trips(study.raw, lower, upper, study.cfg), table)
    return read_table(spark, table)


def zone_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.zone_monthly_volume(_study(spark, folder).clean)


def zone_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    return profiling.zone_price_profile(study.clean, study.cfg)


def payment_mix_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.payment_mix_by_zone(_study(spark, folder).clean)


def zone_hour_supply_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis arriving in and leaving each zone per hour: where a lower price would meet too few of them."""
    return supply.zone_hour_supply_balance(_study_with_stands(spark, folder).clean)


def taxi_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes since a taxi was last set down in a zone, at each pickup there: how long free taxis wait."""
    return occupancy.taxi_idle_time(_study_with_stands(spark, folder).clean)


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis occupied at the same time in each hour, to size the fleet."""
    return occupancy.trips_in_progress(_study_with_stands(spark, folder).clean)


def zone_flow_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Zones by where taxis end up after many trips in a row."""
    ranked, settled, rounds = flows.zone_flow_ranking(_study_with_stands(spark, folder).clean)
    _store_report(demand_models.fit_report(spark, "zone_flow", settled, rounds), "zone-flow")
    return ranked


def demand_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a zone's share of the city's trips moved to a new level."""
    study = _study_with_stands(spark, folder)
    return demand_shifts.demand_change_points(study.clean, study.cfg)


def stored_price_sketches(
    spark: SparkSession, folder: str, first: date = date(2023, 2, 15), last: date = date(2023, 3, 14)
) -> DataFrame:
    """Store a price summary per zone and day, and answer the period from ``first`` to ``last`` from these alone."""
    table = f"{fresh_run_dir(spark, 'price-sketches')}/daily_prices"
    write_table(price_sketches.daily_price_sketches(_study_with_stands(spark, folder).valid).repartition("date"), table, partition_by=["date"])
    return price_sketches.typical_prices(read_table(spark, table), first, last)


# Panel -----------------------------------------------------------------------
def build_hourly_zone_panel(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_run_dir(spark, "panel")
    jobs.build_clean_trips(spark, StudyInputs.from_folder(folder), out)
    return jobs.build_hourly_zone_panel(spark, out)


def panel_extent(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.panel_extent(_study(spark, folder).panel)


def describe_panel_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_column(_study(spark, folder).stored_panel, "trips", integral=True)


def avg_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(_study(spark, folder).stored_panel, "avg_fare_per_mile", 60)


def trips_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(_study(spark, folder).stored_panel, "trips", 60)


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.weekday_hour_heatmap(_study(spark, folder).panel)


def zone_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.zone_volume(_study(spark, folder).panel)


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_zones(_study(spark, folder).panel, 15)


def busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.extreme_cells(_study(spark, folder).panel, 10, fewest=False)


def quietest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.extreme_cells(_study(spark, folder).panel, 10, fewest=True)


def hourly_citywide_demand(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.hourly_citywide_demand(_study(spark, folder).panel)


def zone_active_hours(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.zone_active_hours(_study(spark, folder).panel)


def surge_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken spells of busy hours of every zone, with their trips and prices."""
    study = _study_with_stands(spark, folder)
    return demand_shifts.surge_spells(study.panel, study.cfg)


def explore_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory views stacked in one long table: view, key, value."""
    study = _study(spark, folder)
    p = study.stored_panel
    price = profiling.histogram(p, "avg_fare_per_mile", 60).select(
        F.lit("avg_price_histogram").alias("view"), F.col("bin").cast("string").alias("key"),
        F.col("count").cast("double").alias("value"))
    trips = profiling.histogram(p, "trips", 60).select(
        F.lit("trips_histogram").alias("view"), F.col("bin").cast("string").alias("key"),
        F.col("count").cast("double").alias("value"))
    heat = p.groupBy("day_of_week", "hour").agg(F.sum("trips").alias("t")).select(
        F.lit("weekday_hour_heatmap").alias("view"),
        F.concat_ws("_", F.col("day_of_week").cast("string"), F.col("hour").cast("string")).alias("key"),
        F.col("t").cast("double").alias("value"))
    top = profiling.top_zones(p, 15).select(
        F.lit("top_zones").alias("view"), F.col("PULocationID").cast("string").alias("key"),
        F.col("total_trips").cast("double").alias("value"))
    return price.unionByName(trips).unionByName(heat).unionByName(top)


# Features and splits -----------------------------------------------------------
def model_input_features(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).features


def model_input_features_min_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Model features, stand trips included, with training cells of at least 20 trips."""
    return _study_with_stands(spark, folder, min_train_trips=20).features


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return features.split_summary(_study(spark, folder).panel)


def zone_hour_price_means(spark: SparkSession, folder: str) -> DataFrame:
    return features.zone_hour_price_means(_study(spark, folder).features)


def unseen_holdout_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.unseen_holdout_counts(_study(spark, folder).features)


def zone_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).tiers


# Scenarios ----------------------------------------------------------------------
def scenario_revenue_curves(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    return scenarios.scenario_curves(study.segment_scenarios, ["zone_seg", "rush_seg"], study.cfg)


def segment_worst_case_curve(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    keys = ["zone_seg", "rush_seg"]
    return scenarios.worst_case_curve(scenarios.scenario_curves(study.segment_scenarios, keys, study.cfg), keys)


def segment_robust_factors(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).segment_policy


def zone_robust_factors(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).zone_factors


# Models -------------------------------------------------------------------------
def poisson_baseline_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return demand_models.poisson_coefficients(_study(spark, folder).poisson)


def poisson_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    preds = _study(spark, folder).baseline_predictions
    return preds.select("pickup_hour", "PULocationID", "trips", "q_base_pred")


def negbin_price_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """The price coefficient; convergence and aliased terms are reported in a table of their own."""
    fit = _study(spark, folder).negbin.fit
    report = demand_models.fit_report(spark, "negbin_zonehour_fe", fit.converged, fit.iterations, fit.aliased)
    _store_report(report, "negbin")
    return spark.createDataFrame(
        [(fit.coefficient("log_price_zh"), fit.n_rows)], "coef_log_price_zh double, train_rows long"
    )


def demand_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """What the dispersion assumed by the demand model does to its fit and to the price coefficient."""
    choices, converged = dispersion.demand_dispersion(_study_with_stands(spark, folder).train)
    _store_report(demand_models.fit_report(spark, "demand_dispersion", converged), "dispersion")
    return choices


def negbin_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    preds = _study(spark, folder).negbin_predictions
    return preds.select("pickup_hour", "PULocationID", "trips", "pred")


def negbin_seen_cell_metrics(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    coef = study.negbin.fit.coefficient("log_price_zh")
    m = study.negbin_metrics(study.negbin_predictions)
    return m.select(F.lit("negbin_zonehour_fe").alias("model"), "rows", "MAE", "RMSE",
                       F.lit(coef).alias("coef_log_price_zh"))


def evaluate_negbin_model(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error over all cells of seen zones, and over fully seen cells."""
    study = _study(spark, folder)
    coef = study.negbin.fit.coefficient("log_price_zh")
    all_cells = jobs.demand_models_predictions_all_seen(study)
    scopes = [
        ("all_seen_zones", all_cells),
        ("seen_zone_hours", all_cells.where(F.col("seen_zone_hour"))),
    ]
    out = None
    for scope, cells in scopes:
        part = study.negbin_metrics(cells).select(
            F.lit("negbin_zonehour_fe").alias("model"), F.lit(scope).alias("scope"), "rows", "MAE", "RMSE",
            F.lit(coef).alias("coef_log_price_zh"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def describe_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_column(_study(spark, folder).negbin_predictions, "pred")


def negbin_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    return demand_models.negbin_summary(study.negbin, study.train)


def compare_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout errors of both models and of each zone-hour's plain training mean, on the same cells."""
    study = _study_with_stands(spark, folder)
    key = ["pickup_hour", "PULocationID"]
    means = study.train.groupBy("zone_hour").agg(F.avg("trips").alias("mean_trips"))
    poisson = demand_models.predict_baseline(study.poisson, study.scoreable, study.cfg, neutral_price=False)
    cells = study.negbin_predictions.join(poisson.select(*key, "q_base_pred"), key).join(means, "zone_hour")
    return evaluation.prediction_errors(
        cells, {"negbin_zonehour_fe": "pred", "poisson_baseline": "q_base_pred", "zone_hour_mean": "mean_trips"}
    )


def zone_hour_elasticity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt elasticity per zone and hour of day, in the layout of the zone scenarios."""
    study = _study_with_stands(spark, folder)
    fitted, converged = elasticity.fit_zone_hour_elasticity(study.train, study.poisson, study.cfg)
    report = demand_models.fit_report(spark, "zone_hour_elasticity", converged)
    _store_report(report, "elasticity")
    place = F.row_number().over(Window.partitionBy("PULocationID", "rush_seg").orderBy("hour")) - 1
    return fitted.select(
        F.col("PULocationID").cast("long").alias("LocationID"), "hour", "rush_seg", place.alias("eps_idx"), "eps", "train_cells"
    )


# Policy -------------------------------------------------------------------------
def cell_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).cells.select(*policy.RECOMMENDATION_COLUMNS)


def zone_pricing_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Store the zone policy as one file in descending order of trips, a row for each zone, and read it back."""
    table = f"{fresh_run_dir(spark, 'zone-policy')}/zone_policy"
    write_table(_study(spark, folder).zone_policy.coalesce(1).sortWithinPartitions(F.desc("total_trips"), "PULocationID"), table)
    return read_table(spark, table)


def top_policy_zones(spark: SparkSession, folder: str) -> DataFrame:
    return policy.top_policy_zones(_study(spark, folder).zone_policy, 10)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return policy.recommendation_coverage(_study(spark, folder).cells)


def factor_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return policy.factor_distribution(_study(spark, folder).cells)


def segment_cell_summary(spark: SparkSession, folder: str) -> DataFrame:
    return policy.segment_cell_summary(_study(spark, folder).cells)


def borough_pricing_summary(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    return policy.borough_policy(study.zone_policy, spark.read.parquet(study.inputs.taxi_zones))


def zone_scenario_policy(spark: SparkSession, folder: str) -> DataFrame:
    study = _study(spark, folder)
    return policy.zone_scenario_policy(study.cells, study.zone_factors)


def cell_baseline_revenue(spark: SparkSession, folder: str) -> DataFrame:
    rev = _study(spark, folder).revenue
    return rev.select(
        "pickup_hour", "PULocationID", "q_base_pred", "baseline_revenue", "price_new",
        "worst_case_revenue_at_factor", F.col("worst_case_uplift_pct_rev").alias("worst_case_uplift_pct"),
    )


def total_worst_case_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return policy.total_uplift(_study(spark, folder).revenue)


def uplift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """A 95% interval for the estimated uplift of every recommended zone and of the whole city."""
    return uplift.uplift_interval(_study_with_stands(spark, folder).revenue)


def policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The policy known at the end of February, scored on March cells, beside the retrospective estimate."""
    study = _study_with_stands(spark, folder)
    known = evaluation.zone_hour_policy(
        study.train, study.tiers, study.segment_policy, datetime(2023, 2, 1), study.cfg.train_cutoff, study.cfg
    )
    table = f"{fresh_run_dir(spark, 'backtest')}/february_policy"
    write_table(known, table)
    return evaluation.policy_backtest(study.holdout, read_table(spark, table), study.revenue)


def build_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_dashboard_tables(_study_with_stands(spark, folder), fresh_run_dir(spark, "dashboard"))


def build_pricing_policy(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_run_dir(spark, "policy")
    inputs = StudyInputs.from_folder(folder)
    jobs.build_clean_trips(spark, inputs, out)
    jobs.build_hourly_zone_panel(spark, out)
    return jobs.build_pricing_policy(spark, inputs, out)


def resume_pricing_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.resume_pricing_run(spark, StudyInputs.from_folder(folder), fresh_run_dir(spark, "resume"))


def export_csv_reports(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_csv_reports(_study(spark, folder), fresh_run_dir(spark, "reports"))


# Incremental --------------------------------------------------------------------
# Arrival order used by the incremental queries: out of order, with a rerun.
ARRIVALS = ["trips_2023_02", "trips_2023_01", "trips_2023_03", "trips_2023_01"]


def ingest_month_incremental(spark: SparkSession, folder: str) -> DataFrame:
    by_name = {s.name: s for s in StudyInputs.from_folder(folder).trips}
    store = fresh_run_dir(spark, "ingest")
    clean = None
    for name in ARRIVALS:
        clean = jobs.ingest_month(spark, by_name[name], store)
    write_table(clean, f"{store}/clean_trips")
    return read_table(spark, f"{store}/clean_trips")


def upsert_panel_with_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    by_name = {s.name: s for s in StudyInputs.from_folder(folder).trips}
    store = fresh_run_dir(spark, "upsert")
    panel = None
    for name in ARRIVALS:
        panel = jobs.upsert_panel(spark, by_name[name], store)
    return panel


# Streaming ----------------------------------------------------------------------
def _stream_setup(spark: SparkSession, folder: str, label: str):
    sources = trips_stream.stream_sources_for(spark, list(StudyInputs.from_folder(folder).trips))
    run = fresh_run_dir(spark, label)
    return sources, run


def stream_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    sources, run = _stream_setup(spark, folder, "stream-valid")
    return trips_stream.run_valid_trips(spark, sources, f"{run}/sink", f"{run}/checkpoint")


def stream_zone_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    sources, run = _stream_setup(spark, folder, "stream-counts")
    return trips_stream.run_zone_hour_counts(spark, sources, f"{run}/table", f"{run}/checkpoint")


def stream_quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    sources, run = _stream_setup(spark, folder, "stream-funnel")
    return trips_stream.run_quality_funnel(spark, sources, f"{run}/table", f"{run}/checkpoint")


def live_zone_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips of every zone in each hour of the coming week, kept current while trips stream in."""
    inputs = StudyInputs.from_folder(folder).with_stand_trips(folder)
    run = fresh_run_dir(spark, "stream-forecast")
    sources = trips_stream.stream_sources_for(spark, list(inputs.trips))
    return trips_stream.run_zone_forecast(spark, sources, f"{run}/table", f"{run}/checkpoint")


def stream_hourly_zone_panel(spark: SparkSession, folder: str) -> DataFrame:
    lower, upper, _ = _study(spark, folder).bounds
    sources, run = _stream_setup(spark, folder, "stream-panel")
    return trips_stream.run_hourly_zone_panel(
        spark, sources, f"{run}/table", f"{run}/checkpoint", lower, upper
    )


# Approximate --------------------------------------------------------------------
def approx_trim_bounds(spark: SparkSession, folder: str) -> DataFrame:
    valid = _study(spark, folder).valid
    q = approx_quantiles(valid, "fare_per_mile", [DEFAULT.trim_low, DEFAULT.trim_high], ["p01", "p99"], accuracy=10000)
    n = valid.agg(F.count("fare_per_mile").alias("n"))
    return _one_row(spark, q, n)


def _one_row(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row results side by side (their scalars meet on the driver)."""
    ra, rb = a.first().asDict(), b.first().asDict()
    ra.update(rb)
    return spark.createDataFrame([tuple(ra.values())], ", ".join(
        f"{k} {'long' if k == 'n' else 'double'}" for k in ra
    ))


def approx_cell_median_price(spark: SparkSession, folder: str) -> DataFrame:
    clean = _study(spark, folder).clean
    key = ["pickup_hour", "PULocationID"]
    med = clean.groupBy(*key).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_per_mile", 0.5, 10000).alias("approx_median_fare_per_mile"),
    )
    return med


def approx_panel_trips_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    p = _study(spark, folder).panel
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("trips", [0.25, 0.5, 0.75], 10000).alias("_q"),
    ).select("n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])

