"""Row numbers over a whole table without one task that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.session import fresh_dir, kept

NUMBER = "row number"
_ROWS = 33  # bits of a generated id below the number of its partition
_BLOCK = 12  # bits of an id within its block


def numbered(rows: DataFrame, order: list[Column], name: str = NUMBER) -> DataFrame:
    """``rows`` with ``name``: their place in the given order, from 0 on.  Rows that tie get any order.

    The rows are sorted in ranges; a range's first number is the size of the ranges before it.  The
    sizes are one small row for each partition.  ``order`` should tell frequent values apart by a
    further column, or one range gets them all."""
    spark = rows.sparkSession
    path = fresh_dir(spark, "sorted-rows")
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    part = F.shiftright(name, _ROWS)
    shifts, before = [], 0
    for number, size in sorted(map(tuple, placed.groupBy(part.alias("part")).count().collect())):
        shifts.append((number, before - (number << _ROWS)))
        before += size
    shift = spark.createDataFrame(shifts, "part long, shift long")
    return placed.join(F.broadcast(shift), part == shift["part"]).select(*rows.columns, (F.col(name) + F.col("shift")).alias(name))


def renumbered(rows: DataFrame, id_col: str, name: str = NUMBER) -> DataFrame:
    """``rows`` with ``name``: their place by ``id_col``, from 0 on, found without sorting the rows.

    The ids must differ and lie close together, as generated ones or line numbers do.  A block of
    neighbouring ids becomes one small row, which lists them only if some are missing in between."""
    block = F.shiftright(id_col, _BLOCK)
    ids = rows.select(block.alias("block"), F.col(id_col).alias("id"))
    sizes = kept(ids.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last")), "id-blocks")
    gaps = sizes.where("last - first >= n").select("block")
    listed = ids.join(gaps, "block", "left_semi").groupBy("block").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    before = F.sum("n").over(Window.orderBy("block")) - F.col("n")
    # The blocks' rows go to one task; there is one for thousands of ids.
    blocks = kept(sizes.select("block", "first", before.alias("before")).join(listed, "block", "left"), "numbered-blocks")
    place = F.coalesce(F.array_position("ids", F.col(id_col)) - 1, F.col(id_col) - F.col("first"))
    return rows.join(blocks, block == blocks["block"]).select(*rows.columns, (F.col("before") + place).alias(name))
