"""Parameters of the study, with the defaults of the original analysis."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime


@dataclass(frozen=True)
class StudyConfig:
    """All tunable constants of cleaning, modelling and pricing.

    The defaults reproduce the published study: January to March 2023 trips,
    training on January and February, pricing March.
    """

    # Cleaning
    window_start: datetime = datetime(2023, 1, 1)
    window_end: datetime = datetime(2023, 4, 1)
    weekend_days: tuple[int, ...] = (5, 6)  # Monday is 0
    rush_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18)
    min_duration_min: float = 1.0
    max_duration_min: float = 180.0
    min_distance: float = 0.5
    trim_low: float = 0.01
    trim_high: float = 0.99

    # Panel
    card_code: int = 1
    cash_code: int = 2
    low_volume_trips: int = 10

    # Model features and split
    speed_low: float = 1.0
    speed_high: float = 60.0
    log_floor: float = 1e-3
    train_cutoff: datetime = datetime(2023, 3, 1)
    min_train_trips: int = 10

    # Count models
    negbin_dispersion: float = 1.0
    poisson_alpha: float = 1e-3
    max_iter: int = 100
    tol: float = 1e-9
    prediction_floor: float = 1e-6

    # Tiers and pricing
    top_core: int = 30
    top_mid: int = 100
    factor_lo: float = 0.8
    factor_hi: float = 1.2
    factor_points: int = 21
    min_recommend_trips: int = 20
    tie_rtol: float = 1e-5
    tie_atol: float = 1e-8

    # Streams: files of each feed that one micro-batch reads at most.
    files_per_batch: int = 1000

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)


DEFAULT = StudyConfig()
