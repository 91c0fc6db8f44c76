"""zonefare: demand analysis and robust pricing on taxi trip records, as Spark jobs.

The library cleans raw monthly trip files, aggregates them into an hour-by-zone
demand panel, profiles that panel, fits count models of demand with many fixed
effects, ranks zones into volume tiers and picks, per segment, the price factor
whose worst case over a table of elasticity scenarios is best.

Every step is a function from DataFrames to a DataFrame; the jobs in
``zonefare.plans`` chain them and store their stage tables.
"""

from zonefare.config import StudyConfig

__all__ = ["StudyConfig"]
