"""Reading the input tables of a folder, and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input tables stored as ``<folder>/<name>.parquet``.
TABLES = (
    "raw_readings",
    "landing_files",
    "signal_rules",
    "tenants",
    "buildings",
    "datapoints",
    "observations",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count.

    Beyond ``max_rows`` the frame is returned as is, and Catalyst / AQE pick a
    shuffle join from its measured size instead. Use on inputs that are small
    by nature (rule tables, registries) but could still grow.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def computed_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Compute a dimension once and mark it for broadcast, if it has at most ``max_rows`` rows.

    One job both counts and fetches the rows. Beyond the bound the frame is
    returned as is.
    """
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows)) if rows.num_rows <= max_rows else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back.

    Cuts the lineage of a plan with several branches over an expensive input:
    each branch then scans the compact written columns instead of scanning and
    parsing the input again. ``path`` must be a fresh folder in the shared work
    folder (see :func:`meterflow.session.run_dir`), visible to all executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
