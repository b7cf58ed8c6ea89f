"""Mixing sources to target weights by a hierarchical token budget."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.tokens import count_tokens

#: Groups into which each leaf's seeded order is cut; only one of them is ever sorted.
SLICES = 4096

Path = tuple[str | None, ...]


def share_budget(
    supply: Mapping[Path, int],
    total: float,
    weights: Mapping[Path, float] | None = None,
    exponent: float = 0.7,
    max_epochs: float = 2.0,
) -> dict[Path, float]:
    """Tokens to take from each leaf of a tree of sources.

    ``supply`` has the tokens of every leaf by its path from the root, such as
    ``("en", "web")``. A node's budget is split among its children by
    ``weights`` of their paths; a child without a weight has its supply to the
    power ``exponent``, so that 1 keeps the natural shares and 0 makes them
    equal. No leaf gives more than ``max_epochs`` times its supply: what it
    cannot give goes to its siblings, and only what they cannot give either
    goes to the other children of the ancestors.
    """
    weights = weights or {}
    size: dict[Path, int] = {}
    children: dict[Path, set[Path]] = {}
    for leaf, tokens in supply.items():
        for depth in range(len(leaf) + 1):
            size[leaf[:depth]] = size.get(leaf[:depth], 0) + tokens
            if depth:
                children.setdefault(leaf[: depth - 1], set()).add(leaf[:depth])
    budget = {(): min(total, size.get((), 0) * max_epochs)}
    ready: list[Path] = [()]
    while ready:
        node = ready.pop()
        open_ = {c: weights.get(c, float(size[c]) ** exponent if size[c] else 0.0) for c in children.get(node, ())}
        left = budget[node]
        # Children that cannot use their share are filled first; the rest is shared anew.
        while open_:
            whole = sum(open_.values())
            full = [c for c, w in open_.items() if not w or left * w / whole >= size[c] * max_epochs]
            if not full:
                budget |= {c: left * w / whole for c, w in open_.items()}
                break
            for c in full:
                budget[c] = size[c] * max_epochs if open_.pop(c) else 0.0
            left = max(0.0, left - sum(budget[c] for c in full))
        ready += children.get(node, ())
    return {leaf: budget[leaf] for leaf in supply}


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = ("lang", "source"),
    total_tokens: int | None = None,
    weights: Mapping[Path, float] | None = None,
    exponent: float = 0.7,
    max_epochs: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """Take documents from every source so that their tokens meet the budget of :func:`share_budget`.

    ``docs`` has ``doc_id``, ``n_tokens`` and the columns named by ``levels``,
    from the root's children down to the sources. ``total_tokens`` is the size
    of the mix, by default that of ``docs``. Each epoch has a source's
    documents in an order of its own, drawn from ``seed``; a source gives whole
    epochs and then the shortest beginning of the next one that meets its
    budget. A null level is a source like any other.

    Returns ``docs`` with ``epoch``, from 0: a document taken several times has
    a row for each. The sources are counted on the driver, one row for each.
    """
    leaf = F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))
    tokens = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    docs = docs.drop("epoch")
    columns = docs.columns
    # Nested, so that no column of the table can clash with one made here.
    docs = docs.select("doc_id", leaf.alias("_leaf"), tokens.alias("_tokens"), F.struct("*").alias("row"))
    supply = {tuple(json.loads(r[0])): r[1] for r in docs.groupBy("_leaf").agg(F.sum("_tokens")).collect()}
    total = sum(supply.values()) if total_tokens is None else total_tokens
    budget = share_budget(supply, total, weights, exponent, max_epochs)
    plan = []
    for path, wanted in budget.items():
        whole = int(wanted // supply[path]) if supply[path] else 0
        plan.append((json.dumps(path, ensure_ascii=False, separators=(",", ":")), whole, wanted - whole * supply[path]))
    plan = docs.sparkSession.createDataFrame(plan, "_leaf string, _whole int, _rest double") if plan else None
    if plan is None:
        return docs.select("row.*", F.lit(0).alias("epoch"))
    docs = docs.join(F.broadcast(plan), "_leaf")
    place = F.xxhash64(F.lit(seed), "_whole", "doc_id")
    docs = docs.withColumn("_place", place).withColumn("_slice", F.pmod("_place", F.lit(SLICES)).cast("int"))
    slices = docs.groupBy("_leaf", "_slice").agg(F.sum("_tokens").alias("_n"))
    earlier = Window.partitionBy("_leaf").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    docs = docs.join(slices, ["_leaf", "_slice"])
    sure = F.col("_before") + F.col("_n") <= F.col("_rest")
    edge = ~sure & (F.col("_before") < F.col("_rest"))
    inside = docs.where(~edge).withColumn("_last", sure.cast("int"))
    order = Window.partitionBy("_leaf", "_slice").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("_tokens").over(order), F.lit(0))
    border = docs.where(edge).withColumn("_last", (reached < F.col("_rest")).cast("int"))
    chosen = inside.unionByName(border).withColumn("_times", F.col("_whole") + F.col("_last")).where("_times > 0")
    epoch = F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch")
    return chosen.select(*[F.col("row")[c].alias(c) for c in columns], epoch)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of the whole ``documents`` table in which no source outweighs the others by its size alone.

    Returns ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``epoch``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    return mix_sources(stored(count_tokens(docs, keep_text=False)))
