"""Stage jobs that store their outputs, resume after a stop, and ingest incrementally.

Stage tables are written through ``zonefare.sources.tables`` so a reader sees
either the previous complete version or the new complete version, never a
partial one. A stage is complete once its completion record is committed,
which happens only after all of its tables are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.columns import hour_bucket
from zonefare.operators import cleaning, demand_models, features, panel as panel_ops, policy, profiling, scenarios
from zonefare.plans.study import Study, StudyInputs
from zonefare.sources.tables import current_version, export_csv, read_table, table_exists, write_table
from zonefare.sources.trips import TripSource, read_trip_file


def _bounds_row(spark: SparkSession, lower, upper, n) -> DataFrame:
    return spark.createDataFrame([(lower, upper, int(n))], "p01 double, p99 double, n long")


# Stage 1: clean trips --------------------------------------------------------
def build_clean_trips(spark: SparkSession, inputs: StudyInputs, out_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Read and clean the monthly trips; store the clean table, bounds and quality report."""
    study = Study(spark, inputs, cfg)
    lower, upper, n = study.bounds
    write_table(study.clean_with_source, f"{out_dir}/clean_trips")
    write_table(_bounds_row(spark, lower, upper, n), f"{out_dir}/trim_bounds")
    write_table(study.quality_funnel(), f"{out_dir}/quality_report")
    return read_table(spark, f"{out_dir}/clean_trips")


# Stage 2: panel ----------------------------------------------------------------
def build_hourly_zone_panel(spark: SparkSession, out_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Aggregate the stored clean trips into the panel; store it, its CSV and its reports.

    Each version of the panel has a CSV of its own, so the stage can run again in the same folder.
    """
    clean = read_table(spark, f"{out_dir}/clean_trips")
    cells = panel_ops.hourly_zone_panel(clean.drop("source_table"), cfg)
    version = write_table(cells, f"{out_dir}/hourly_zone_panel").rsplit("/", 1)[1]
    stored = read_table(spark, f"{out_dir}/hourly_zone_panel")
    export_csv(stored, f"{out_dir}/reports/{version}/hourly_zone_panel.csv", ["pickup_hour", "PULocationID"])
    write_table(profiling.panel_extent(stored), f"{out_dir}/panel_extent")
    write_table(profiling.describe_column(stored, "trips", cfg, integral=True), f"{out_dir}/panel_trips_summary")
    write_table(profiling.extreme_cells(stored, 10, fewest=False), f"{out_dir}/busiest_cells")
    write_table(profiling.extreme_cells(stored, 10, fewest=True), f"{out_dir}/quietest_cells")
    return stored


# Stage 3: pricing policy -------------------------------------------------------
def pricing_outputs(study: Study) -> dict[str, DataFrame]:
    """All tables of the policy stage, keyed by table name."""
    curves = scenarios.scenario_curves(study.segment_scenarios, ["zone_seg", "rush_seg"], study.cfg)
    return {
        "pricing_policy_segments": study.segment_policy,
        "pricing_policy_granular": policy.granular_policy(study.revenue),
        "pricing_policy_zone_agg": study.zone_policy,
        "pricing_policy_sim_segment": curves,
        "recommendation_coverage": policy.recommendation_coverage(study.cells),
        "factor_distribution": policy.factor_distribution(study.cells),
        "total_worst_case_uplift": policy.total_uplift(study.revenue),
    }


def build_pricing_policy(
    spark: SparkSession, inputs: StudyInputs, out_dir: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Fit the baseline, build the cell policy and its side reports from the stored panel."""
    stored = read_table(spark, f"{out_dir}/hourly_zone_panel")
    study = Study(spark, inputs, cfg, panel_table=stored)
    for name, df in pricing_outputs(study).items():
        write_table(df, f"{out_dir}/{name}")
    return read_table(spark, f"{out_dir}/pricing_policy_granular")


def build_dashboard_tables(study: Study, out_dir: str) -> DataFrame:
    """Store the tables behind the four dashboard pages; returns the page of zones.

    ``zone_page`` has demand and pricing policy of every zone in the lookup or the panel.
    ``summary_*`` are coverage, total worst-case uplift and the top policy zones, ``hourly_page`` is
    demand by weekday and hour, and ``method_*`` are the segment factors and scenario curves.
    """
    spark, cells = study.spark, study.stored_panel
    demand = cells.groupBy(F.col("PULocationID").cast("long").alias("LocationID")).agg(
        F.sum("trips").alias("trips"),
        (F.sum(F.col("avg_fare_per_mile") * F.col("trips")) / F.sum("trips")).alias("avg_fare_per_mile"),
    )
    lookup = spark.read.parquet(study.inputs.taxi_zones).select(
        F.col("LocationID").cast("long").alias("LocationID"), "Borough", "Zone", "service_zone")
    tiers = study.tiers.select(F.col("PULocationID").alias("LocationID"), "zone_seg")
    priced = study.zone_policy.select(
        F.col("PULocationID").alias("LocationID"), "factor_zone_weighted", "avg_worst_uplift_pct", "total_trips")
    zones = lookup.join(demand, "LocationID", "full").join(tiers, "LocationID", "left").join(priced, "LocationID", "left")
    outputs = pricing_outputs(study)
    pages = {
        "summary_coverage": outputs["recommendation_coverage"],
        "summary_uplift": outputs["total_worst_case_uplift"],
        "summary_top_zones": policy.top_policy_zones(study.zone_policy),
        "zone_page": zones.select(
            "LocationID", "Borough", "Zone", "service_zone", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            "avg_fare_per_mile", F.coalesce("zone_seg", F.lit("outer")).alias("zone_seg"), "factor_zone_weighted",
            "avg_worst_uplift_pct", F.coalesce("total_trips", F.lit(0)).cast("long").alias("recommended_trips"),
        ),
        "hourly_page": cells.groupBy("day_of_week", "hour", "rush_hour").agg(F.sum("trips").alias("trips")),
        "method_segment_factors": outputs["pricing_policy_segments"],
        "method_scenario_curves": outputs["pricing_policy_sim_segment"],
    }
    for name, page in pages.items():
        write_table(page, f"{out_dir}/{name}")
    return read_table(spark, f"{out_dir}/zone_page")


# Resumable run -----------------------------------------------------------------
STAGES = [("clean_trips", "clean_trips"), ("panel", "hourly_zone_panel"), ("cell_policy", "pricing_policy_granular")]


def _inputs_state(spark: SparkSession, inputs: StudyInputs, cfg: StudyConfig) -> str:
    """The parameters, and for each input table its path, size, number of files and time of change."""
    parts = [repr(cfg)]
    for path in [*(source.path for source in inputs.trips), inputs.segment_scenarios]:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
        size = fs.getContentSummary(where)
        parts.append(f"{path} {size.getLength()} {size.getFileCount()} {fs.getFileStatus(where).getModificationTime()}")
    return "\n".join(parts)


def resume_pricing_run(spark: SparkSession, inputs: StudyInputs, out_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Run the three stages in order, skipping those already complete.

    A stage's completion record is committed only after all its tables, so a
    stop anywhere leaves the stage incomplete and the rerun redoes it from its
    (complete) inputs. The redo writes new versions; nothing is appended. The record
    names the state of the input files and the parameters: once these differ, the stage and
    all after it run again.
    """
    state = _inputs_state(spark, inputs, cfg)
    runners = {
        "clean_trips": lambda: build_clean_trips(spark, inputs, out_dir, cfg),
        "panel": lambda: build_hourly_zone_panel(spark, out_dir, cfg),
        "cell_policy": lambda: build_pricing_policy(spark, inputs, out_dir, cfg),
    }
    results = []
    for stage, table in STAGES:
        marker = f"{out_dir}/_stages/{stage}"
        record = read_table(spark, marker).first() if table_exists(spark, marker) else None
        if record is not None and record["inputs"] == state:
            results.append((stage, record["output_rows"], "skipped"))
            continue
        runners[stage]()
        rows = read_table(spark, f"{out_dir}/{table}").count()
        write_table(spark.createDataFrame([(stage, rows, state)], "stage string, output_rows long, inputs string"), marker)
        results.append((stage, int(rows), "done"))
    return spark.createDataFrame(results, "stage string, output_rows long, status string")


# Reports -------------------------------------------------------------------------
def export_csv_reports(study: Study, out_dir: str) -> DataFrame:
    """Write the seven reports of the study as headed CSV files; one row per report."""
    spark = study.spark
    nb = study.negbin
    metrics = study.negbin_metrics(demand_models_predictions_all_seen(study)).select(
        F.lit("negbin_zonehour_fe").alias("model"), "MAE", "RMSE",
        F.lit(float(nb.fit.coefficient("log_price_zh"))).alias("coef_log_price_zh"),
    )
    outputs = pricing_outputs(study)
    curves = outputs["pricing_policy_sim_segment"].select("zone_seg", "rush_seg", "eps", "factor", "revenue_multiplier")
    reports = [
        ("quality_report_step1", study.quality_funnel(), None),
        ("hourly_zone_panel", study.stored_panel, ["pickup_hour", "PULocationID"]),
        ("glm_zonehour_fe_metrics", metrics, None),
        ("pricing_policy_segments", outputs["pricing_policy_segments"], ["zone_seg", "rush_seg"]),
        ("pricing_policy_granular", outputs["pricing_policy_granular"], ["pickup_hour", "PULocationID"]),
        ("pricing_policy_zone_agg", outputs["pricing_policy_zone_agg"], [F.desc("total_trips"), F.asc("PULocationID")]),
        ("pricing_policy_sim_segment", curves, ["zone_seg", "rush_seg", "eps", "factor"]),
    ]
    rows = []
    for name, df, order in reports:
        rows.append((name, export_csv(df, f"{out_dir}/{name}.csv", order)))
    return spark.createDataFrame(rows, "report string, rows long")


def demand_models_predictions_all_seen(study: Study) -> DataFrame:
    """Negative-binomial predictions for every holdout cell of a seen zone."""
    cells = features.keep_seen_zones(study.holdout, study.train)
    return demand_models.negbin_predict(study.negbin, cells, unseen_hours="zone_mean")


# Incremental ingest ------------------------------------------------------------
def _ingested_names(spark: SparkSession, store: str) -> list[str]:
    if not table_exists(spark, f"{store}/_ingested"):
        return []
    return sorted(r["source_table"] for r in read_table(spark, f"{store}/_ingested").collect())


def ingest_month(
    spark: SparkSession, source: TripSource, store: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Add (or replace) one monthly file in the store; returns the clean trips of all ingested files.

    The file's valid rows are stored as that file's own table, so ingesting it
    again replaces its contribution and no other file's rows are written. The trim bounds
    are then recomputed over the valid rows of every ingested file. Clean trips are those
    rows within the bounds, picked where they are read, which equals a full rebuild over
    the same files.
    """
    valid = cleaning.valid_trips(read_trip_file(spark, source), cfg)
    write_table(valid, f"{store}/valid/{source.name}")
    names = sorted(set(_ingested_names(spark, store)) | {source.name})
    write_table(spark.createDataFrame([(n,) for n in names], "source_table string"), f"{store}/_ingested")
    all_valid = reduce(DataFrame.unionByName, (read_table(spark, f"{store}/valid/{name}") for name in names))
    lower, upper, count = cleaning.collect_bounds(cleaning.trim_bounds(all_valid, cfg))
    write_table(_bounds_row(spark, lower, upper, count), f"{store}/trim_bounds")
    return cleaning.clean_trips_from_valid(all_valid, lower, upper, cfg)


def upsert_panel(spark: SparkSession, source: TripSource, store: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Merge the panel cells touched by a newly arrived file into the stored panel.

    With the panel is stored what it was built from: the trim bounds and the version of each
    file's rows. Touched cells are those of files whose version has changed since, old and new
    rows alike and late rows for earlier months included, and those of rows that enter or leave the
    trim because the bounds moved. They are recomputed from the clean trips. That record is
    written after the panel, so a run that stopped anywhere is made good by the next one.
    """
    clean = ingest_month(spark, source, store, cfg).drop("source_table")
    bounds = read_table(spark, f"{store}/trim_bounds").first()
    versions = {name: current_version(spark, f"{store}/valid/{name}") for name in _ingested_names(spark, store)}
    table, record = f"{store}/hourly_zone_panel", f"{store}/_panel_inputs"
    if table_exists(spark, record):
        built_from = read_table(spark, record).collect()  # a row for each file
        touched = _touched_cells(spark, built_from, versions, bounds).distinct().checkpoint()
        key = panel_ops.PANEL_KEY
        fresh = panel_ops.hourly_zone_panel(clean.join(touched, key, "left_semi"), cfg)
        merged = read_table(spark, table).join(touched, key, "left_anti").unionByName(fresh)
    else:
        merged = panel_ops.hourly_zone_panel(clean, cfg)
    write_table(merged, table)
    rows = [(name, version, bounds["p01"], bounds["p99"]) for name, version in versions.items()]
    write_table(spark.createDataFrame(rows, "source_table string, version string, p01 double, p99 double"), record)
    return read_table(spark, table)


def _touched_cells(spark: SparkSession, built_from: list, versions: dict[str, str], bounds) -> DataFrame:
    """Keys of the cells that may differ from a panel built from other versions or bounds."""
    old = {row["source_table"]: row["version"] for row in built_from}
    changed = {path for name in old.keys() | versions.keys() if old.get(name) != versions.get(name)
               for path in (old.get(name), versions.get(name)) if path}
    price, moved = F.col("fare_per_mile"), F.lit(False)
    for name in ("p01", "p99"):
        ends = [value for value in (built_from[0][name], bounds[name]) if value is not None]
        if len(ends) == 2 and ends[0] != ends[1]:
            moved = moved | price.between(min(ends), max(ends))
        elif len(ends) == 1:
            moved = F.lit(True)  # there were no bounds before, or are none now
    parts = [spark.read.parquet(path) for path in sorted(changed)]
    parts += [spark.read.parquet(path).where(moved) for path in versions.values() if path not in changed]
    keys = [part.select(hour_bucket(F.col("tpep_pickup_datetime")).alias("pickup_hour"), "PULocationID") for part in parts]
    return reduce(DataFrame.unionByName, keys)
