"""Trip files as a stream: valid trips, cell counts, stage counts, a live panel and a live forecast.

Each monthly feed is a file stream with its own stored schema; the streams are
conformed to the declared schema and unioned, so files may arrive in any
order and in any number of micro-batches. No watermark is set: a late row
(a pickup in an earlier month) still updates its own cell, which the study
requires. Streaming state is bounded by the number of distinct hour-by-zone
cells, not by the number of trips.

Sinks are exactly once across restarts:

* valid trips go to Spark's file sink, whose commit log makes each
  micro-batch's files visible once;
* aggregates go through ``foreachBatch`` into a keyed stage table, committing
  each batch under its batch id, so a batch replayed after a failure is
  skipped instead of applied twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.columns import hour_bucket
from zonefare.operators import cleaning
from zonefare.operators.panel import PANEL_KEY, panel_of_stored
from zonefare.sources.tables import current_version, read_table, table_exists, write_table
from zonefare.sources.trips import TripSource, conform_trips


@dataclass(frozen=True)
class StreamSource:
    """A monthly feed: the folder its files land in, their name pattern and stored schema."""

    name: str
    folder: str
    pattern: str
    schema: T.StructType


def stream_sources_for(spark: SparkSession, sources: list[TripSource]) -> list[StreamSource]:
    """Stream definitions for existing tables, taking each stored schema from its footer.

    A table is a single file or a folder of part files; new part files join the stream.
    """
    out = []
    for s in sources:
        path = s.path.rstrip("/")
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        is_folder = where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()
        folder, pattern = (path, "*.parquet") if is_folder else os.path.split(path)
        out.append(StreamSource(s.name, folder, pattern, spark.read.parquet(s.path).schema))
    return out


def trip_stream(spark: SparkSession, sources: list[StreamSource], files_per_batch: int = DEFAULT.files_per_batch) -> DataFrame:
    """All feeds as one stream of declared-schema trip rows."""
    out = None
    for s in sources:
        raw = (
            spark.readStream.schema(s.schema)
            .option("pathGlobFilter", s.pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(s.folder)
        )
        conformed = conform_trips(raw, s.name)
        out = conformed if out is None else out.unionByName(conformed)
    return out


def stream_valid_rows(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return cleaning.valid_trips(trips, cfg)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_valid_trips(
    spark: SparkSession, sources: list[StreamSource], sink: str, checkpoint: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Append row-level valid trips to a Parquet sink; returns the sink's committed rows."""
    valid = stream_valid_rows(trip_stream(spark, sources, cfg.files_per_batch), cfg)
    _run(valid.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


def _merge_by_key(table: str, keys: list[str]):
    """A ``foreachBatch`` function that upserts updated keys into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not table_exists(spark, table):
            write_table(batch, table, sequence=batch_id)
            return
        current = read_table(spark, table)
        updates = batch.select(*current.columns).persist()  # read twice, but aggregated once
        try:
            merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
            write_table(merged, table, sequence=batch_id)
        finally:
            updates.unpersist()

    return merge


def _replace_table(table: str):
    def replace(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, sequence=batch_id)

    return replace


def run_zone_hour_counts(
    spark: SparkSession, sources: list[StreamSource], table: str, checkpoint: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Valid trips per (pickup_hour, zone), kept in a keyed table as batches arrive."""
    valid = stream_valid_rows(trip_stream(spark, sources, cfg.files_per_batch), cfg)
    counts = valid.groupBy(
        hour_bucket(F.col("tpep_pickup_datetime")).alias("pickup_hour"), "PULocationID"
    ).agg(F.count(F.lit(1)).alias("valid_trips"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_merge_by_key(table, PANEL_KEY)), checkpoint)
    return read_table(spark, table)


def run_quality_funnel(
    spark: SparkSession, sources: list[StreamSource], table: str, checkpoint: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Running counts of raw rows, rows after the base rules and after the minimum distance."""
    counts = cleaning.stage_counts(trip_stream(spark, sources, cfg.files_per_batch), cfg)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_table(table)), checkpoint)
    return read_table(spark, table)


def run_hourly_zone_panel(
    spark: SparkSession,
    sources: list[StreamSource],
    table: str,
    checkpoint: str,
    lower: float,
    upper: float,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """The panel over valid trips within given price bounds, upserted by cell key.

    Each micro-batch adds its trips to a store partitioned by pickup date, then computes all cells of
    the dates it touches anew from their stored trips. No trips are kept in streaming state.
    A batch replayed after a stop finds its trips stored and adds none twice.
    """
    trips = f"{table}/_trips"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("pickup_date", F.to_date("pickup_hour"))
        write_table(new, f"{trips}/{batch_id}", ["pickup_date"], sequence=0)
        reader = batch.sparkSession.read.schema(new.schema)  # a batch without valid trips has no files
        stored = [reader.parquet(current_version(batch.sparkSession, f"{trips}/{n}")) for n in range(batch_id + 1)]
        dates = [row[0] for row in stored[-1].select("pickup_date").distinct().collect()]  # days of the study
        stored = [part.where(F.col("pickup_date").isin(dates)) for part in stored]
        merge(panel_of_stored(reduce(DataFrame.unionByName, stored), cfg), batch_id)

    merge = _merge_by_key(table, PANEL_KEY)
    valid = stream_valid_rows(trip_stream(spark, sources, cfg.files_per_batch), cfg).where(cleaning.within_bounds(lower, upper))
    rows = valid.select(
        hour_bucket(F.col("tpep_pickup_datetime")).alias("pickup_hour"), "PULocationID",
        "fare_per_mile", "trip_distance", "trip_duration_min", "payment_type",
    )
    _run(rows.writeStream.foreachBatch(add), checkpoint)
    return read_table(spark, table)


_FORECAST_WEEKS = 12
_WEEK_WEIGHT = 0.7  # of a week, against the week after it


def run_zone_forecast(
    spark: SparkSession, sources: list[StreamSource], table: str, checkpoint: str, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Expected trips of every zone in each hour of the week after the study, kept current as trips arrive.

    The forecast is the weighted mean of the same hour in the twelve weeks before; weeks without trips
    count as none. A trip bears on one hour of the coming week only, so state and table hold at most
    168 rows for each zone, with exact counts by week. Older trips only make their zone known.
    """
    start = F.lit(cfg.window_end.isoformat()).cast("timestamp_ntz")
    valid = stream_valid_rows(trip_stream(spark, sources, cfg.files_per_batch), cfg)
    hour = hour_bucket(F.col("tpep_pickup_datetime"))
    weeks = F.ceil(F.datediff(F.to_date(start), F.to_date(hour)) / 7).cast("int")
    rows = valid.select("PULocationID", weeks.alias("weeks"), (hour + F.make_dt_interval(weeks * 7)).alias("forecast_hour"))
    past = range(1, _FORECAST_WEEKS + 1)
    counts = rows.groupBy("PULocationID", "forecast_hour").agg(*[F.count_if(F.col("weeks") == k).alias(f"trips_{k}") for k in past])
    total = sum(_WEEK_WEIGHT**k for k in past)
    expected = sum((F.col(f"trips_{k}") * (_WEEK_WEIGHT**k / total) for k in past), F.lit(0.0))
    key = ["PULocationID", "forecast_hour"]
    forecast = counts.select(*key, expected.alias("expected_trips"))
    _run(forecast.writeStream.outputMode("update").foreachBatch(_merge_by_key(table, key)), checkpoint)

    kept = read_table(spark, table)
    hours = F.sequence(start, start + F.make_dt_interval(F.lit(6), F.lit(23)), F.make_dt_interval(F.lit(0), F.lit(1)))
    zones = kept.select("PULocationID").distinct().select("PULocationID", F.explode(hours).alias("forecast_hour"))
    return zones.join(kept, key, "left").select(*key, F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"))


__all__ = [
    "StreamSource",
    "stream_sources_for",
    "trip_stream",
    "run_valid_trips",
    "run_zone_hour_counts",
    "run_quality_funnel",
    "run_hourly_zone_panel",
    "run_zone_forecast",
]
