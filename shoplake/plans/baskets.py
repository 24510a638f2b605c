"""Products that the same customers buy.

Counting common buyers by pairing all products of each customer costs the
square of what the busiest customer bought. Only small baskets are paired
here. Large ones become columns of a 0/1 matrix of products and customers,
and its product with itself counts their pairs in square blocks. A block
passes on the best few partners of each of its products, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.staging import staged

# Distinct products up to which a customer's products are paired directly.
SMALL_BASKET = 100
# Products on each side of a block, and customers in each of its steps.
BLOCK_PRODUCTS, BLOCK_CUSTOMERS = 2048, 256
# Pairs of products that one task makes or counts, and products of a block whose counts travel in one row.
PAIRS_TOGETHER, ROWS_LISTED = 1 << 20, 16


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` with ``number``, from 0 without gaps in ascending order."""
    places = F.monotonically_increasing_id()
    ordered = staged(rows.select(key).distinct().orderBy(key).select(
        key, F.shiftright(places, 33).alias("part"), places.bitwiseAND((1 << 33) - 1).alias("place")), "numbered")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))  # one row per sorted partition
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return staged(ordered.join(F.broadcast(starts), "part").select(key, (F.col("start") + F.col("place")).alias("number")),
                  "numbered")


def _best_partners(parts: Iterator[pd.DataFrame], most: int, side: int, width: int) -> Iterator[pd.DataFrame]:
    """The ``most`` best partners of every product in each block; parts arrive ordered by block."""

    def matrix(cells: np.ndarray) -> np.ndarray:
        filled = np.zeros(side * width, np.float32)
        filled[cells] = 1
        return filled.reshape(side, width)

    def best(block: tuple[int, int], listed: list[tuple], common: np.ndarray | None) -> pd.DataFrame:
        # A block that only small baskets fill has few cells, so it never becomes a matrix.
        if common is None:
            cells, count = (np.concatenate(part) for part in zip(*listed))
        else:
            common = common.reshape(-1)
            for some, counts in listed:
                common[some] += counts
            cells = np.flatnonzero(common)
            count = common[cells]
        product, other = cells // side, cells % side
        if block[0] == block[1]:
            apart = product != other
            product, other, count = product[apart], other[apart], count[apart]
        order = np.lexsort((other, -count, product))
        product, other, count = product[order], other[order], count[order]
        kept = np.arange(len(product)) - np.searchsorted(product, product) < most
        return pd.DataFrame({"product": block[0] * side + product[kept], "other": block[1] * side + other[kept],
                             "common_buyers": count[kept]})

    block, listed, common = None, [], None
    for part in parts:
        for a, b, cells, columns, counts in part.itertuples(index=False):
            if (a, b) != block:
                if block is not None:
                    yield best(block, listed, common)
                block, listed, common = (a, b), [], None
            if columns is None:
                listed.append((cells, counts))
            else:
                if common is None:
                    common = np.zeros((side, side), np.int64)
                common += (matrix(cells) @ matrix(columns).T).astype(np.int64)
    if block is not None:
        yield best(block, listed, common)


def also_bought(orders: DataFrame, products: DataFrame, most: int = 5, small_basket: int = SMALL_BASKET,
                side: int = BLOCK_PRODUCTS, width: int = BLOCK_CUSTOMERS) -> DataFrame:
    """For each product, the ``most`` other products with the most buyers in common, ties by product id.

    Orders without a customer or of an unknown product do not count. The
    result does not depend on ``small_basket``, ``side`` or ``width``.
    """
    sales = (orders.where("customer_id is not null").join(products.select("product_id"), "product_id", "left_semi")
             .select("product_id", "customer_id").distinct())
    sales = staged(sales, "buyers")
    names = numbered(sales, "product_id")
    bought = staged(sales.join(names, "product_id").select("customer_id", F.col("number").alias("product")), "baskets")
    baskets = staged(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "basket-sizes")
    block, place = F.expr(f"product div {side}"), F.col("product") % side

    # A few bytes of baskets make many pairs, so tasks are dealt by the pairs they make and not by their input.
    few = baskets.where(F.col("size") <= small_basket)
    tasks = (few.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0) // PAIRS_TOGETHER + 1
    small = bought.join(few, "customer_id").select(
        "customer_id", block.alias("a"), place.alias("row")).repartition(tasks, "customer_id")
    pairs = small.join(small.select("customer_id", F.col("a").alias("b"), F.col("row").alias("column")), "customer_id")
    pairs = pairs.where("a <> b or row <> column").select(
        "a", "b", F.expr(f"row div {ROWS_LISTED}").alias("rows"), (F.col("row") * side + F.col("column")).cast("int").alias("cell"))
    counted = pairs.repartition(tasks, "a", "b", "rows").groupBy("a", "b", "rows", "cell").agg(F.count(F.lit(1)).alias("n"))
    paired = counted.groupBy("a", "b", "rows").agg(F.collect_list(F.struct("cell", "n")).alias("found")).select(
        "a", "b", F.col("found.cell").alias("cells"), F.lit(None).cast("array<int>").alias("columns"),
        F.col("found.n").alias("counts"))

    large = numbered(baskets.where(F.col("size") > small_basket), "customer_id")
    tiles = bought.join(large, "customer_id").groupBy(block.alias("a"), F.expr(f"number div {width}").alias("group")).agg(
        F.collect_list((place * width + F.col("number") % width).cast("int")).alias("cells"))
    tiles = staged(tiles, "basket-tiles")
    # Two blocks of products have buyers in common only where both have a tile of the same customers.
    multiplied = tiles.join(tiles.toDF("b", "group", "columns"), "group").select(
        "a", "b", "cells", "columns", F.lit(None).cast("array<long>").alias("counts"))
    found = paired.unionByName(multiplied).repartition("a", "b").sortWithinPartitions("a", "b").mapInPandas(
        lambda batches: _best_partners(batches, most, side, width), "product long, other long, common_buyers long")

    first = Window.partitionBy("product").orderBy(F.desc("common_buyers"), "other")
    found = found.withColumn("position", F.row_number().over(first)).where(F.col("position") <= most)
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    return (found.join(buyers, "product").join(names.toDF("product_id", "product"), "product")
            .join(names.toDF("other_product_id", "other"), "other")
            .select("product_id", "position", "other_product_id", "common_buyers",
                    (F.col("common_buyers") / F.col("buyers")).alias("share")))
