"""Helpers the corpus operators share: saved tables, gapless ranks, neighbouring rows."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from placetally.storage import job_dir


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the driver took it from, if they don't have it installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    computing ``df`` again.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_rank(
    df: DataFrame, key: str, order: Sequence[str], name: str = "rank", parts: int = 256, part: Column | None = None
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps among the rows of each ``key``.

    The rows of a key are dealt over ``parts`` pieces by a hash of ``order``;
    each piece is numbered on its own and shifted by the sizes of the pieces
    before it, so a key that holds most rows is still spread over many tasks.
    Ranks follow ``order`` within a piece only, unless ``part`` deals the rows
    over numbered pieces in that order.
    ``df`` is read twice: pass a saved table or a cheap plan. Rows with a NULL
    key form one group. Rows equal in ``order`` are numbered in any order.
    """
    key_column = F.col(key)
    split = df.withColumn("_key", F.struct(key_column.alias("k"))).withColumn(
        "_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int") if part is None else part
    )
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        split.groupBy("_key", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy("_key", "_part").orderBy(*order)
    numbered = split.join(shifts, ["_key", "_part"]).withColumn(
        name, F.col("_shift") + F.row_number().over(within) - 1
    )
    return numbered.drop("_key", "_part", "_shift")


def with_neighbours(df: DataFrame, order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add structs ``before`` and ``after`` with ``values`` of the rows next to each row in ``order``.

    One pass over the ``order`` columns finds where about equal blocks start
    and end. Every row goes to its block; a block's first and last row also go
    to the blocks beside it, so one shuffle is enough and no task sees more
    than a block. The first row has no ``before`` and the last no ``after``
    (NULL). ``order`` should identify rows; equal ones are ordered at will.
    """
    key = F.struct(*order)
    blocks = max(2, 2 * shuffle_partitions(df.sparkSession))
    edges = (
        df.select(key.alias("key"))
        .repartitionByRange(blocks, "key")
        .groupBy(F.spark_partition_id().alias("block"))
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .sort("first")
        .collect()  # two keys a block
    )
    if not edges:
        nothing = F.lit(None).cast(df.select(F.struct(*[c.alias(n) for n, c in values.items()])).schema[0].dataType)
        return df.withColumn("before", nothing).withColumn("after", nothing)
    types = df.select(*order).schema

    def literals(rows: Sequence[Row]) -> Column:
        return F.array(*[F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, types, strict=True)]) for r in rows])

    # A row's block is found in two short searches: first among every ``width``-th start, then in that run.
    width = int(len(edges) ** 0.5) + 1
    starts, ends = [e["first"] for e in edges], [e["last"] for e in edges]
    runs = F.array(*[literals(starts[i : i + width]) for i in range(0, len(starts), width)])
    run, own = F.col("_run"), F.col("_own")
    copies = F.array_compact(
        F.array(
            own,
            F.when((own > 0) & (F.get(literals(starts), own) == key), own - 1),
            F.when((own < len(ends) - 1) & (F.get(literals(ends), own) == key), own + 1),
        )
    )
    dealt = (
        df.withColumn("_key", key)
        .withColumn("_run", F.size(F.filter(literals(starts[::width]), lambda start: start <= F.col("_key"))) - 1)
        .withColumn("_own", run * width + F.size(F.filter(F.get(runs, run), lambda start: start <= F.col("_key"))) - 1)
        .withColumn("_block", F.explode(copies))
        .drop("_key", "_run")
        .repartition("_block")  # here, so that the values below aren't shuffled beside the columns they copy
    )
    beside = Window.partitionBy("_block").orderBy(*order)
    value = F.struct(*[c.alias(n) for n, c in values.items()])
    return (
        dealt.withColumn("before", F.lag(value).over(beside))
        .withColumn("after", F.lead(value).over(beside))
        .where(F.col("_own") == F.col("_block"))
        .drop("_own", "_block")
    )
