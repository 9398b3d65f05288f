"""What demand and its forecasts mean for planning: profiles, stock cover and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.rounding import r2, r4
from leadtime.operators.features import eligibility

TREND_WEEKS = 8


def demand_profile(records: DataFrame) -> DataFrame:
    """Per product: its model, mean weekly demand, recent trend and share of days without demand.

    Every calendar day from the first to the last record counts; days without
    a record have no demand.  The trend is the least-squares slope through the
    sums of the last eight weeks, null for a shorter history.
    """
    daily = records.groupBy("product_id", F.to_date("record_date").alias("day")).agg(F.sum("quantity_sold").alias("sold"))
    # One row per day is left, so a product's window is as long as its calendar.
    last = F.max("day").over(Window.partitionBy("product_id"))
    week = TREND_WEEKS - 1 - F.floor(F.date_diff("last", "day") / 7)
    middle = (TREND_WEEKS - 1) / 2
    spread = sum((w - middle) ** 2 for w in range(TREND_WEEKS))
    per_product = (
        daily.withColumn("last", last)
        .groupBy("product_id")
        .agg(
            (F.date_diff(F.max("day"), F.min("day")) + 1).alias("days"),
            F.sum("sold").alias("total"),
            F.count_if(F.col("sold") != 0).alias("selling_days"),
            F.sum(F.when(week >= 0, (week - middle) * F.col("sold")).otherwise(0.0)).alias("moment"),
        )
    )
    model = eligibility(records).select("product_id", "records", "estimator")
    return model.join(per_product, "product_id").select(
        "product_id",
        F.col("records").cast("long").alias("records"),
        "estimator",
        (7 * F.col("total") / F.col("days")).alias("mean_weekly_demand"),
        F.when(F.col("days") >= 7 * TREND_WEEKS, r4(F.col("moment") / spread)).alias("weekly_trend"),
        (1 - F.col("selling_days") / F.col("days")).alias("zero_day_share"),
    )


def stock_cover(forecast: DataFrame, records: DataFrame) -> DataFrame:
    """Per forecast product: its last known stock, the days that it covers and the day it runs out.

    Predictions have two decimals, and so have their running totals, however large a
    model lets them grow; the one of the last day is the predicted total.
    """
    place = F.when(F.col("inventory_level").isNotNull(), F.struct("record_date", "record_id"))
    stock = records.groupBy("product_id").agg(
        F.max_by(F.struct("inventory_level", "record_date"), place).alias("last")
    ).select("product_id", F.col("last.inventory_level").alias("stock"), F.col("last.record_date").alias("stock_date"))
    so_far = Window.partitionBy("product_id").orderBy("forecast_date")
    running = r2(F.sum("predicted_demand").over(so_far))
    days = forecast.select("product_id", "forecast_date", running.alias("running")).join(stock, "product_id", "left")
    return days.groupBy("product_id").agg(
        F.first("stock").alias("stock"),
        F.first("stock_date").alias("stock_date"),
        F.max("running").alias("predicted_total"),
        F.when(F.first("stock").isNotNull(), F.count_if(F.col("running") <= F.col("stock"))).cast("int").alias("days_covered"),
        F.min(F.when(F.col("running") > F.col("stock"), F.col("forecast_date"))).alias("runout_date"),
    )


def forecast_errors(model: DataFrame, standin: DataFrame, realised: DataFrame) -> DataFrame:
    """Errors of two forecasts against realised demand, per product and week ahead.

    Each record is compared with its product's forecast for the same calendar
    day; records without one do not count.
    """
    first = F.min("day").over(Window.partitionBy("product_id"))

    def days(forecast: DataFrame, name: str) -> DataFrame:
        values = F.struct("predicted_demand", "confidence_lower", "confidence_upper").alias(name)
        return forecast.select("product_id", F.to_date("forecast_date").alias("day"), values)

    def measures(name: str, prefix: str) -> list:
        error = F.col(f"{name}.predicted_demand") - F.col("quantity_sold")
        inside = F.col("quantity_sold").between(F.col(f"{name}.confidence_lower"), F.col(f"{name}.confidence_upper"))
        return [
            F.avg(F.abs(error)).alias(f"{prefix}mae"),
            F.avg(error).alias(f"{prefix}bias"),
            F.avg(inside.cast("double")).alias(f"{prefix}in_band"),
        ]

    ahead = (F.floor(F.date_diff("day", "first") / 7) + 1).cast("int")
    both = days(model, "model").withColumn("first", first).join(days(standin, "standin"), ["product_id", "day"])
    compared = realised.withColumn("day", F.to_date("record_date")).join(
        both.withColumn("week_ahead", ahead), ["product_id", "day"]
    )
    return compared.groupBy("product_id", "week_ahead").agg(
        F.count(F.lit(1)).alias("records"), *measures("model", ""), *measures("standin", "standin_")
    )
