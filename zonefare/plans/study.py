"""One run of the study over a set of input tables, with each stage built once.

``Study`` wires the operators into the study's data flow::

    monthly trips -> valid trips -> trim bounds -> clean trips -> panel
    panel -> model features -> train / holdout -> tiers, Poisson, negative binomial
    segment scenarios -> robust factors -> cell recommendations -> zone policy

Trip-sized stages stay lazy: they are scanned where they are used, with
filters and column pruning pushed to Parquet. Panel-sized stages that feed
several branches (``stored_panel``, the model features) are small, so they are
written to the cluster's shared checkpoint folder once; that cuts their
lineage and survives the loss of an executor.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators import cleaning, demand_models, features, panel, policy, scenarios, tiers
from zonefare.session import ensure_checkpoint_dir, stored
from zonefare.sources.trips import TripSource, monthly_sources, read_monthly_trips


@dataclass(frozen=True)
class StudyInputs:
    """Paths of the study's input tables."""

    trips: tuple[TripSource, ...]
    taxi_zones: str | None = None
    zone_scenarios: str | None = None
    segment_scenarios: str | None = None

    @classmethod
    def from_folder(cls, folder: str) -> "StudyInputs":
        """The standard layout: ``trips_2023_0{1,2,3}``, ``taxi_zones``, ``*_scenarios``."""
        base = folder.rstrip("/")
        return cls(
            trips=tuple(monthly_sources(base)),
            taxi_zones=f"{base}/taxi_zones.parquet",
            zone_scenarios=f"{base}/zone_scenarios.parquet",
            segment_scenarios=f"{base}/segment_scenarios.parquet",
        )

    def with_stand_trips(self, folder: str) -> "StudyInputs":
        """These inputs and the trips from taxi stands, which are delivered apart from the monthly files."""
        stands = TripSource("stand_trips", f"{folder.rstrip('/')}/stand_trips.parquet", self.trips[0].month)
        return replace(self, trips=(*self.trips, stands))

    def only(self, names: list[str]) -> "StudyInputs":
        keep = tuple(s for s in self.trips if s.name in names)
        return StudyInputs(keep, self.taxi_zones, self.zone_scenarios, self.segment_scenarios)


class Study:
    """Lazily built, memoised stages of one study run."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: StudyInputs,
        cfg: StudyConfig = DEFAULT,
        min_train_trips: int | None = None,
        clean_table: DataFrame | None = None,
        panel_table: DataFrame | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg
        self.min_train_trips = min_train_trips
        # Stored stage tables, when a job resumes from them instead of raw trips.
        self._clean_table = clean_table
        self._panel_table = panel_table
        ensure_checkpoint_dir(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Study":
        return cls(spark, StudyInputs.from_folder(folder), **kw)

    # Trips ---------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return read_monthly_trips(self.spark, list(self.inputs.trips))

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_trips(self.raw, self.cfg)

    @cached_property
    def bounds_table(self) -> DataFrame:
        return cleaning.trim_bounds(self.valid, self.cfg)

    @cached_property
    def bounds(self) -> tuple:
        """``(p01, p99, n_valid)`` on the driver: three scalars."""
        return cleaning.collect_bounds(self.bounds_table)

    @cached_property
    def clean_with_source(self) -> DataFrame:
        lower, upper, _ = self.bounds
        return cleaning.clean_trips_from_valid(self.valid, lower, upper, self.cfg)

    @cached_property
    def clean(self) -> DataFrame:
        if self._clean_table is not None:
            return self._clean_table.drop("source_table")
        return self.clean_with_source.drop("source_table")

    def quality_funnel(self) -> DataFrame:
        lower, upper, _ = self.bounds
        return cleaning.quality_funnel(self.raw, lower, upper, self.cfg)

    # Panel ---------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        """The panel, computed where it is used: a result computes only the columns it needs."""
        if self._panel_table is not None:
            return self._panel_table
        return panel.hourly_zone_panel(self.clean, self.cfg)

    @cached_property
    def stored_panel(self) -> DataFrame:
        """The panel computed once, for results that read it several times."""
        return self.panel if self._panel_table is not None else stored(self.panel, "panel")

    # Features ------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return stored(features.model_input_features(self.stored_panel, self.cfg, self.min_train_trips), "features")

    @cached_property
    def train(self) -> DataFrame:
        return features.train_rows(self.features)

    @cached_property
    def holdout(self) -> DataFrame:
        return features.holdout_rows(self.features)

    @cached_property
    def scoreable(self) -> DataFrame:
        return features.scoreable_holdout(self.features)

    @cached_property
    def tiers(self) -> DataFrame:
        return tiers.zone_tiers(self.train, self.cfg)

    # Scenarios and policy ------------------------------------------------
    @cached_property
    def segment_scenarios(self) -> DataFrame:
        return scenarios.segment_scenarios(self.spark.read.parquet(self.inputs.segment_scenarios))

    @cached_property
    def segment_policy(self) -> DataFrame:
        factors = scenarios.robust_factors(self.segment_scenarios, ["zone_seg", "rush_seg"], self.cfg)
        return stored(factors.drop("n_scenarios"), "segment-policy")

    @cached_property
    def zone_factors(self) -> DataFrame:
        table = scenarios.zone_scenarios(self.spark.read.parquet(self.inputs.zone_scenarios))
        return scenarios.robust_factors(table, ["LocationID", "rush_seg"], self.cfg)

    @cached_property
    def cells(self) -> DataFrame:
        return stored(policy.cell_recommendations(self.scoreable, self.tiers, self.segment_policy, self.cfg), "cells")

    @cached_property
    def zone_policy(self) -> DataFrame:
        return policy.zone_policy(self.cells)

    # Models --------------------------------------------------------------
    @cached_property
    def poisson(self) -> demand_models.PoissonBaseline:
        return demand_models.fit_poisson_baseline(self.train, self.cfg)

    @cached_property
    def baseline_predictions(self) -> DataFrame:
        return demand_models.predict_baseline(self.poisson, self.scoreable, self.cfg)

    @cached_property
    def revenue(self) -> DataFrame:
        return policy.cell_revenue(self.cells, self.baseline_predictions)

    @cached_property
    def negbin(self) -> demand_models.NegBinModel:
        return demand_models.fit_negbin(self.train, self.cfg)

    @cached_property
    def negbin_scoreable(self) -> DataFrame:
        """Holdout cells whose zone-hour and weekday both occur in training."""
        train = self.train
        cells = features.keep_seen_zone_hours(self.holdout, train)
        return cells.join(train.select("day_of_week").distinct(), "day_of_week", "left_semi")

    @cached_property
    def negbin_predictions(self) -> DataFrame:
        return demand_models.negbin_predict(self.negbin, self.negbin_scoreable)

    def negbin_metrics(self, cells: DataFrame) -> DataFrame:
        err = F.col("trips").cast("double") - F.col("pred")
        return cells.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(err)).alias("MAE"),
            F.sqrt(F.avg(err * err)).alias("RMSE"),
        )
