"""Storing and reading back results: permanent tables, session views and work folders.

Stored tables are plain Parquet folders, optionally partitioned.  Writing to
an existing target fails unless ``mode="overwrite"`` is asked for; an
overwrite replaces the old contents completely, or only the partitions being
written when ``dynamic_partitions`` is set.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local session without one gets a new temporary folder, as all of it runs
    on this machine; a cluster session without one is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir() and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="marginlens-"))
    root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder is set; set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under the shared work root."""
    return f"{work_root(spark)}/marginlens/{name}-{uuid.uuid4().hex}"


def save_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
    dynamic_partitions: bool = False,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to ``target`` and return the target.

    ``mode`` is ``errorifexists`` (the default: never clobber a stored table),
    ``overwrite`` or ``append``.  With ``dynamic_partitions`` an overwrite
    replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(target)
    return target


def load_table(spark: SparkSession, target: str, schema: StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table; with a ``schema`` the columns come back in its order and types."""
    reader = spark.read.format(fmt)
    if schema is None:
        return reader.load(target)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return reader.schema(struct).load(target).select(*struct.fieldNames())


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as session view ``name`` (replacing any view of that name).

    With ``cache`` the view's rows are kept in executor memory (spilling to
    disk) so several reports reuse one computation.
    """
    if cache:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later stages then read the written files instead of recomputing the plan,
    and a lost executor costs a re-read rather than a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
