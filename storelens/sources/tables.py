"""Access to the raw tables and to the job output area.

Raw tables live as one Parquet dataset per table name in a folder. Job outputs
are written below the shared folder that the cluster names in
``spark.checkpoint.dir`` (or ``storelens.output.dir`` when a deployment wants
them elsewhere), in a fresh sub-folder per job run, so a job never overwrites
or removes anything it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.storage import oldest_entry

# The five raw tables of the store, by their source name, with the warehouse
# table each one is loaded into.
RAW_TABLES = {
    "order_lines": "ONLINE_SALES",
    "shoppers": "CUSTOMERS",
    "gst_rates": "TAX_AMOUNT",
    "coupon_offers": "DISCOUNT_COUPON",
    "ad_spend": "MARKETING_SPEND",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The shared output folder of the cluster.

    ``storelens.output.dir`` wins when set, then ``spark.checkpoint.dir``,
    then the checkpoint folder set on the context.
    """
    for key in ("storelens.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        "No shared output folder: set spark.checkpoint.dir (or storelens.output.dir) "
        "to a folder every executor can reach."
    )


def lasting_dir(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """The folder in which ``job`` keeps its table between runs on ``table`` of
    ``folder``. A source that gains files keeps it; one that was replaced begins
    a new one."""
    path = table_path(folder, table)
    return f"{shared_dir(spark)}/storelens/{job}/{hashlib.md5(f'{path} {oldest_entry(spark, path)}'.encode('utf-8')).hexdigest()}"


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A new, unique output folder for one run of ``job``."""
    tag = hashlib.md5((source or "").encode("utf-8")).hexdigest()[:8]
    return f"{shared_dir(spark)}/storelens/{job}/{tag}-{uuid.uuid4().hex[:12]}"
