"""Demand forecasts from stored orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.context import RetailData

FIRST_MONTH, MONTHS = (2024, 10), 3


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def category_demand_forecast(data: RetailData, first_month: tuple[int, int] = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Units of each category in the months from ``first_month`` on: ordered, a year before, and forecast.

    The forecast takes all categories' units of the same month a year before, scales them
    by how the twelve months before ``first_month`` compare with the twelve before those, and gives
    each category its share of these twelve months. Later orders have no influence. Without
    orders in both years there is no growth to see, and none is assumed. ``months`` may be up to 12.
    """
    start = first_month[0] * 12 + first_month[1] - 1
    per_product = (data.orders.where("quantity between 1 and 10 and order_date is not null")
                   .groupBy("product_id", _month("order_date").alias("month")).agg(F.sum("quantity").alias("units")))
    units = (per_product.join(data.products.select("product_id", "category_id"), "product_id")
             .groupBy("category_id", "month").agg(F.sum("units").alias("units"))
             .join(data.categories.select("category_id"), "category_id", "left_semi"))

    def total(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(first, last), F.col("units"))), F.lit(0))

    # One row of totals, and one row per category and month.
    overall = units.agg(total(start - 12, start - 1).alias("recent"), total(start - 24, start - 13).alias("earlier"),
                        *[total(month - 12, month - 12).alias(f"m{month}") for month in range(start, start + months)])
    seasons = overall.select("recent", "earlier", F.explode(F.array(*[
        F.struct(F.lit(month).alias("month"), F.col(f"m{month}").alias("season")) for month in range(start, start + months)])).alias("s"))
    rows = data.categories.select("category_id", "category_name").crossJoin(seasons.select("recent", "earlier", "s.*"))
    shares = units.groupBy("category_id").agg(total(start - 12, start - 1).alias("own"))
    growth = F.coalesce(F.try_divide("recent", F.when(F.col("earlier") > 0, F.col("earlier"))), F.lit(1.0))
    forecast = F.coalesce(F.col("season") * growth * F.try_divide("own", "recent"), F.lit(0.0)).cast("double")
    past = units.select("category_id", (F.col("month") + 12).alias("month"), F.col("units").alias("last_year_units"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint").alias(column)
    return (rows.join(shares, "category_id", "left").join(units, ["category_id", "month"], "left").join(past, ["category_id", "month"], "left")
            .select("category_id", "category_name", name.alias("year_month"), count("units"), count("last_year_units"), forecast.alias("forecast_units")))
