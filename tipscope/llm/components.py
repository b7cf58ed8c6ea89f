"""Connected components of a link table, and stored intermediate tables."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipscope.session import materialize, shared_folder

#: Spark's setting to delete a query's shuffle files when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder of each table that :func:`stored` wrote.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    For tables too wide for a checkpoint of plain rows: the files are columnar
    and compressed, later steps read only the columns they use, and a lost
    executor costs no recomputation. The shuffle files behind the table are
    deleted once it is written.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned.

    Call it once everything derived from them is stored itself. Raises
    ``KeyError`` for any other table, and for one released before.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def connected_components(links: DataFrame, a: str = "a", b: str = "b", rounds: int = 50) -> DataFrame:
    """Label every linked id with the smallest id that it can reach.

    Distributed union-find by alternating stars: each id first hands its
    larger neighbours, then its smaller ones, to the smallest id it knows,
    until nothing changes. The link table never grows, the number of rounds
    grows with the logarithm of the longest chain, and an id with very many
    links is pre-aggregated before each shuffle. Links with a null end or to
    oneself count for nothing. Returns ``id`` and ``component_id``; ids
    without a link are absent. Raises ``RuntimeError`` if the labels are
    not final after ``rounds`` rounds.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = materialize(links)
    state = None
    for _ in range(rounds):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Each row now points to a smaller id.
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(least.select("u", F.col("m").alias("v")).union(small).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("v").alias("id")).distinct()
            return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                roots.select("id", F.col("id").alias("component_id"))
            )
        state = now
    raise RuntimeError(f"components not final after {rounds} rounds")
