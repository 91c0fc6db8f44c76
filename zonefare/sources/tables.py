"""Stage tables that readers never see half-written, and single-file CSV reports.

A stage table is a folder of immutable versions plus a commit log::

    <table>/v-<id>/part-*.parquet     one complete Parquet write per version
    <table>/_commits/<seq>            tiny file naming the version it commits

A version becomes visible only when its commit file appears, and the commit
file is created under a temporary name and then renamed, which is atomic on
HDFS and on local file systems. Readers take the highest committed sequence, so
an interrupted write leaves the previous version in force and a rerun simply
writes a new version. Old versions are kept for readers still using them;
``expired_versions`` names those that may be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically: temporary name, then rename."""
    fs, final = _fs(spark, path)
    tmp = _path(spark, f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not publish {path}: it already exists")


def _read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _commit_names(spark: SparkSession, table: str) -> list[str]:
    fs, p = _fs(spark, f"{table}/{_COMMITS}")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(n for n in names if n.isdigit())


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the committed version of ``table``, or None if there is none."""
    commits = _commit_names(spark, table)
    if not commits:
        return None
    name = _read_small_file(spark, f"{table}/{_COMMITS}/{commits[-1]}").strip()
    return f"{table}/{name}"


def expired_versions(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Folders of committed versions older than the last ``keep``, oldest first.

    Nothing is deleted here: whoever runs the store removes the folders once no reader uses
    them. The current version is never among them, nor is a write that is still going on.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    commits = _commit_names(spark, table)
    names = [_read_small_file(spark, f"{table}/{_COMMITS}/{commit}").strip() for commit in commits]
    return [f"{table}/{name}" for name in names[:-keep]]


def committed_sequence(spark: SparkSession, table: str) -> int:
    """The sequence number of the last commit, -1 when nothing is committed."""
    commits = _commit_names(spark, table)
    return int(commits[-1]) if commits else -1


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def write_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    sequence: int | None = None,
) -> str:
    """Write ``df`` as the new version of ``table`` and commit it.

    ``sequence`` pins the commit number, which makes a retried commit of the
    same logical step (a streaming batch, an ingestion) idempotent: if that
    number is already committed the write is skipped.
    """
    spark = df.sparkSession
    if sequence is not None and committed_sequence(spark, table) >= sequence:
        return current_version(spark, table)
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{version}")
    seq = sequence if sequence is not None else committed_sequence(spark, table) + 1
    _write_small_file(spark, f"{table}/{_COMMITS}/{seq:020d}", version)
    return f"{table}/{version}"


def read_table(
    spark: SparkSession, table: str, columns: list[str] | None = None
) -> DataFrame:
    """The committed version of a stage table, whole or only the wanted columns it has."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    df = spark.read.parquet(version)
    if columns is not None:
        present = {c.lower(): c for c in df.columns}
        df = df.select(*[present[c.lower()] for c in columns if c.lower() in present])
    return df


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> int:
    """Write ``df`` as one headed CSV file at ``path``; returns its data rows.

    Reports are at most panel-sized (hours by zones), so a single writer task is
    bounded; the sort itself is distributed.
    """
    spark = df.sparkSession
    if order_by:
        df = df.orderBy(*order_by)
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", True).csv(staging)
    fs, staging_path = _fs(spark, staging)
    parts = [
        st.getPath()
        for st in fs.listStatus(staging_path)
        if st.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    if not fs.rename(parts[0], _path(spark, path)):
        raise RuntimeError(f"could not move CSV report to {path}")
    # The staging folder was made by this call; only its bookkeeping files remain.
    fs.delete(staging_path, True)
    return spark.read.option("header", True).csv(path).count()
