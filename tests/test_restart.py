"""Jobs that stop midway end equal to a full rebuild; streams read tables of any number of files."""

from __future__ import annotations

import pytest

from zonefare.config import DEFAULT
from zonefare.operators import cleaning, panel
from zonefare.plans import jobs, queries
from zonefare.plans.study import Study, StudyInputs
from zonefare.sources.tables import expired_versions, read_table, write_table
from zonefare.sources.trips import TripSource, read_monthly_trips
from zonefare.streaming import trips_stream


class Stopped(Exception):
    pass


def _rows(df):
    return {(r["pickup_hour"], r["PULocationID"]): (r["trips"], round(r["median_fare_per_mile"], 9)) for r in df.collect()}


def test_upsert_after_a_stop_at_every_write(spark, tiny_dir, scratch_dir, monkeypatch):
    sources = list(StudyInputs.from_folder(tiny_dir).trips)
    clean, _ = cleaning.clean_trips(read_monthly_trips(spark, sources))
    expected = _rows(panel.hourly_zone_panel(clean))
    write, left = jobs.write_table, [0]

    def stopping_write(*args, **kwargs):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        return write(*args, **kwargs)

    for source in sources[:2]:
        jobs.upsert_panel(spark, source, scratch_dir)
    monkeypatch.setattr(jobs, "write_table", stopping_write)
    for writes in range(5):  # before each write: trips, files, bounds, panel and what it was built from
        left[0] = writes
        with pytest.raises(Stopped):
            jobs.upsert_panel(spark, sources[2], scratch_dir)
    left[0] = 99
    assert _rows(jobs.upsert_panel(spark, sources[2], scratch_dir)) == expected


def test_streams_read_folders_and_resume(spark, tiny_dir, scratch_dir):
    sources = []
    for source in StudyInputs.from_folder(tiny_dir).trips:
        path = f"{scratch_dir}/{source.name}.parquet"
        spark.read.parquet(source.path).repartition(3).write.parquet(path)
        sources.append(TripSource(source.name, path, source.month))
    valid = cleaning.valid_trips(read_monthly_trips(spark, sources))
    cfg = DEFAULT.with_(files_per_batch=1)
    run = lambda feeds: trips_stream.run_valid_trips(spark, feeds, f"{scratch_dir}/sink", f"{scratch_dir}/state", cfg)
    feeds = trips_stream.stream_sources_for(spark, sources)
    assert run(feeds).count() == valid.count()
    spark.read.parquet(sources[0].path).write.mode("append").parquet(sources[0].path + "-more")
    assert run(feeds).count() == valid.count()
    spark.read.parquet(sources[0].path + "-more").write.mode("append").parquet(sources[0].path)
    first = valid.where(f"source_table = '{sources[0].name}'").count()
    assert run(feeds).count() == valid.count() + first


def test_stream_panel_recomputes_touched_cells_and_resumes(spark, tiny_dir, scratch_dir):
    sources = list(StudyInputs.from_folder(tiny_dir).trips)
    split = []
    for source in sources:
        path = f"{scratch_dir}/{source.name}.parquet"
        spark.read.parquet(source.path).repartition(2).write.parquet(path)
        split.append(TripSource(source.name, path, source.month))
    clean, _ = cleaning.clean_trips(read_monthly_trips(spark, sources))
    lower, upper = clean.selectExpr("min(fare_per_mile)", "max(fare_per_mile)").first()
    feeds, cfg = trips_stream.stream_sources_for(spark, split), DEFAULT.with_(files_per_batch=1)
    run = lambda: trips_stream.run_hourly_zone_panel(
        spark, feeds, f"{scratch_dir}/panel", f"{scratch_dir}/state", lower, upper, cfg
    )
    assert _rows(run()) == _rows(panel.hourly_zone_panel(clean))
    late = f"{scratch_dir}/late"
    spark.read.parquet(sources[0].path).write.parquet(late)
    spark.read.parquet(late).write.mode("append").parquet(split[0].path)
    twice = clean.unionByName(clean.where(f"source_table = '{sources[0].name}'"))
    assert _rows(run()) == _rows(panel.hourly_zone_panel(twice))


def test_more_stored_trips_are_dealt_to_more_tasks(spark, tiny_dir, monkeypatch):
    clean, _ = cleaning.clean_trips(read_monthly_trips(spark, list(StudyInputs.from_folder(tiny_dir).trips)))
    whole, tasks = panel.hourly_zone_panel, []
    monkeypatch.setattr(panel, "hourly_zone_panel", lambda trips, cfg: tasks.append(trips.rdd.getNumPartitions()) or whole(trips, cfg))
    for size in (1000, 500):
        monkeypatch.setattr(panel, "_TRIPS_IN_TASK", size)
        assert _rows(panel.panel_of_stored(clean)) == _rows(whole(clean))
    assert tasks == [clean.count() // size + 1 for size in (1000, 500)] and tasks[0] > 1


def test_finished_stages_run_again_once_parameters_change(spark, tiny_dir, scratch_dir):
    inputs = StudyInputs.from_folder(tiny_dir).with_stand_trips(tiny_dir)
    run = lambda cfg: {r["stage"]: (r["output_rows"], r["status"]) for r in jobs.resume_pricing_run(spark, inputs, scratch_dir, cfg).collect()}
    first, again = run(DEFAULT), run(DEFAULT)
    assert {status for _, status in first.values()} == {"done"}
    assert again == {stage: (rows, "skipped") for stage, (rows, _) in first.items()}
    changed = run(DEFAULT.with_(min_distance=2.0))
    assert {status for _, status in changed.values()} == {"done"} and changed["clean_trips"][0] < first["clean_trips"][0]


def test_published_factors_are_exact(spark, tiny_dir):
    curve = queries.scenario_revenue_curves(spark, tiny_dir).where("factor_idx = 1").select("factor").distinct().collect()
    assert [r[0] for r in curve] == [0.8200000000000001]
    core = queries.segment_robust_factors(spark, tiny_dir).where("zone_seg = 'core' and rush_seg = 0").first()
    assert 1.0183993761470242 in core.asDict().values()


def test_rejected_and_clean_trips_are_all_trips(spark, small_dir):
    count = lambda df: {r["source_table"]: r["count"] for r in df.groupBy("source_table").count().collect()}
    rejected = queries.quarantine_rejected_trips(spark, small_dir).cache()
    raw = read_monthly_trips(spark, list(StudyInputs.from_folder(small_dir).trips))
    kept, lost = count(cleaning.clean_trips(raw)[0]), count(rejected)
    assert {name: kept[name] + lost[name] for name in kept} == count(raw)
    rules = {r[0] for r in rejected.select("failed_rules").distinct().collect()}
    assert {"price", "zone", "fare,total"} <= rules and not any("price" in r and r != "price" for r in rules)


def test_higher_training_minimum_keeps_the_same_holdout(spark, tiny_dir):
    inputs = StudyInputs.from_folder(tiny_dir).with_stand_trips(tiny_dir)
    usual = Study(spark, inputs).features
    strict = queries.model_input_features_min_trips(spark, tiny_dir)
    key = ["pickup_hour", "PULocationID"]
    holdout = lambda df: {tuple(r) for r in df.where("split = 'holdout'").select(key).collect()}
    assert holdout(strict) == holdout(usual)
    expected = {tuple(r) for r in usual.where("split = 'train' and trips >= 20").select(key).collect()}
    assert expected and {tuple(r) for r in strict.where("split = 'train'").select(key).collect()} == expected


def test_expired_versions_leave_the_current_one(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    versions = [write_table(spark.range(n), table) for n in (1, 2, 3)]
    assert expired_versions(spark, table) == versions[:2] and expired_versions(spark, table, keep=2) == versions[:1]
    assert expired_versions(spark, table, keep=5) == expired_versions(spark, f"{scratch_dir}/none") == []
    assert read_table(spark, table).count() == 3
    with pytest.raises(ValueError):
        expired_versions(spark, table, keep=0)


def test_forecast_resumes_with_late_files(spark, tiny_dir, scratch_dir):
    whole = {tuple(r)[:2]: r["expected_trips"] for r in queries.live_zone_forecast(spark, tiny_dir).collect()}
    folder, parts = f"{scratch_dir}/feed", list(StudyInputs.from_folder(tiny_dir).with_stand_trips(tiny_dir).trips)
    trips = read_monthly_trips(spark, parts).drop("source_table")
    for part in (1, 0):  # later trips arrive first
        trips.where(f"cast(month(tpep_pickup_datetime) >= 3 as int) = {part}").write.mode("append").parquet(folder)
        feeds = trips_stream.stream_sources_for(spark, [TripSource("feed", folder, parts[0].month)])
        found = trips_stream.run_zone_forecast(spark, feeds, f"{scratch_dir}/table", f"{scratch_dir}/state")
    assert {tuple(r)[:2]: r["expected_trips"] for r in found.collect()} == whole
    assert len(whole) % 168 == 0 and max(whole.values()) > 0
