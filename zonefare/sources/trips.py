"""Monthly trip files: a declared schema over files whose schemas drift.

Trip feeds change over time: integer widths differ between months, counts are
sometimes stored as doubles, and a column may change case or disappear. Each
file is read with its own stored schema, its wanted columns are matched by name
with case ignored and cast to the declared type, and the files are then unioned
by name. Only the wanted columns are selected, so the Parquet scan reads nothing
else.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The wanted trip columns and their declared Spark SQL types, in output order.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("passenger_count", "int"),
    ("RatecodeID", "int"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]

# Without these the study cannot run; every other wanted column is optional.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]


@dataclass(frozen=True)
class TripSource:
    """One monthly trip file: its table name, its path and the month it covers."""

    name: str
    path: str
    month: date


def monthly_sources(folder: str, year: int = 2023, months=(1, 2, 3)) -> list[TripSource]:
    """The monthly trip tables ``trips_<year>_<mm>.parquet`` of a folder."""
    out = []
    for m in months:
        name = f"trips_{year}_{m:02d}"
        out.append(TripSource(name, f"{folder.rstrip('/')}/{name}.parquet", date(year, m, 1)))
    return out


def _short_type(dt: T.DataType) -> str:
    return dt.simpleString()


def _stored_columns(df: DataFrame) -> dict[str, T.StructField]:
    """Stored fields keyed by lower-case name (first one wins on a clash)."""
    out: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        out.setdefault(field.name.lower(), field)
    return out


def _cast_to(col: Column, stored: T.DataType, declared: str) -> Column:
    """Cast one stored column to its declared type.

    NaN in a floating column becomes null first, so that comparisons in the
    validity rules treat it as missing rather than as a large number.
    Floating values cast to integers with ``try_cast`` so a stray fraction or an
    out-of-range value yields null instead of failing the job.
    """
    if isinstance(stored, (T.DoubleType, T.FloatType)):
        col = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    if declared == "timestamp_ntz":
        if isinstance(stored, T.TimestampType):
            # A zoned timestamp is shown as wall-clock time of the session zone.
            return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        return col.try_cast("timestamp_ntz")
    return col.try_cast(declared)


def read_trip_file(spark: SparkSession, source: TripSource) -> DataFrame:
    """One monthly file in the declared schema, plus ``source_table``."""
    return conform_trips(spark.read.parquet(source.path), source.name)


def conform_trips(raw: DataFrame, source_name: str) -> DataFrame:
    """Select the wanted columns of one file's rows, cast to the declared schema.

    Works on batch and streaming DataFrames alike.
    """
    stored = _stored_columns(raw)
    cols = []
    for name, declared in TRIP_COLUMNS:
        field = stored.get(name.lower())
        if field is None:
            cols.append(F.lit(None).cast(declared).alias(name))
        else:
            cols.append(_cast_to(F.col(f"`{field.name}`"), field.dataType, declared).alias(name))
    cols.append(F.lit(source_name).alias("source_table"))
    return raw.select(*cols)


def _check_required(spark: SparkSession, sources: list[TripSource]) -> None:
    present: set[str] = set()
    for s in sources:
        present |= set(_stored_columns(spark.read.parquet(s.path)).keys())
    missing = [c for c in REQUIRED_COLUMNS if c.lower() not in present]
    if missing:
        raise ValueError(
            "required trip columns missing from every file: " + ", ".join(missing)
        )


def read_monthly_trips(spark: SparkSession, sources: list[TripSource]) -> DataFrame:
    """All rows of the monthly files in one table of the declared schema.

    Repeated, late and broken rows are kept. A required column missing from
    every file is an error; a column missing from some files is null there.
    """
    if not sources:
        raise ValueError("no trip sources given")
    _check_required(spark, sources)
    frames = [read_trip_file(spark, s) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_drift_report(spark: SparkSession, sources: list[TripSource]) -> DataFrame:
    """Per file and wanted column: presence, stored name and type, and cast need.

    Built from the Parquet footers only; no trip row is read.
    """
    rows = []
    for s in sources:
        stored = _stored_columns(spark.read.parquet(s.path))
        for name, declared in TRIP_COLUMNS:
            field = stored.get(name.lower())
            stored_type = _short_type(field.dataType) if field else None
            rows.append(
                (
                    s.name,
                    name,
                    field is not None,
                    field.name if field else None,
                    stored_type,
                    declared,
                    field is not None and stored_type != declared,
                )
            )
    schema = T.StructType(
        [
            T.StructField("source_table", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
            T.StructField("stored_name", T.StringType(), True),
            T.StructField("stored_type", T.StringType(), True),
            T.StructField("declared_type", T.StringType(), False),
            T.StructField("needs_cast", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
