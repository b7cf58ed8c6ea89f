"""Where jobs keep intermediate tables and results.

Jobs that materialise a table (to use it several times without recomputing
the trips) or write results need a folder that every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir`` (or
that was set with ``SparkContext.setCheckpointDir``). Results go to
``spark.tipscope.output.dir`` when set, otherwise under the checkpoint folder.

Only a ``local[...]`` session, whose executors all share one machine, gets a
fresh temporary folder when nothing is configured; on a cluster a missing
setting is an error, since a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tipscope.output.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when missing."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the session's settings but not yet given to the context.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tipscope-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their results."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or _join(shared_folder(spark), "tipscope-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`."""
    return _join(output_root(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used when one computed table feeds several outputs, so the trips are
    scanned once. A reliable checkpoint survives the loss of executors,
    unlike a cache or a local checkpoint.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
