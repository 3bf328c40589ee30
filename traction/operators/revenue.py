"""How revenue moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.functions.expressions import utc_date
from traction.operators.rollups import one_per_id


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """What each account paid per currency and UTC month, each invoice once."""
    paid = one_per_id(invoices.where((F.col("amount_paid") > 0) & F.col("company_id").isNotNull())
                      .select("id", "company_id", "currency", "amount_paid", F.coalesce("paid_at", "created_at").alias("at")))
    return (paid.groupBy("company_id", F.lower("currency").alias("currency"), F.trunc(utc_date("at"), "month").alias("month"))
            .agg(F.sum("amount_paid").alias("revenue")))


def revenue_movements(revenue: DataFrame) -> DataFrame:
    """Accounts and revenue per currency, month and movement against the month before.

    An account is ``new`` in its first month, ``lost`` in the month after one it
    paid in (with a revenue of 0), ``returned`` after such a gap, else ``grown``,
    ``shrunk`` or ``unchanged``. A currency's months end with its last payment.
    """
    months = Window.partitionBy("company_id", "currency").orderBy("month")
    row = revenue.withColumns({"last_month": F.lag("month").over(months), "last": F.lag("revenue").over(months),
                               "next_month": F.lead("month").over(months)})
    follows = F.col("last_month") == F.add_months("month", -1)
    movement = (F.when(F.col("last").isNull(), "new").when(~follows, "returned").when(F.col("revenue") > F.col("last"), "grown")
                .when(F.col("revenue") < F.col("last"), "shrunk").otherwise("unchanged"))
    money, after = "decimal(28,4)", F.add_months("month", 1)
    now = F.struct(F.col("month").alias("month"), movement.alias("movement"), F.col("revenue").cast(money).alias("revenue"),
                   (F.col("revenue") - F.when(follows, F.col("last")).otherwise(F.lit(0))).cast(money).alias("change"))
    lost = F.when(F.col("next_month").isNull() | (F.col("next_month") > after), F.struct(
        after.alias("month"), F.lit("lost").alias("movement"), F.lit(0).cast(money).alias("revenue"), (-F.col("revenue")).cast(money).alias("change")))
    moves = (row.select("currency", F.inline(F.array_compact(F.array(now, lost))))
             .groupBy("currency", "month", "movement")
             .agg(F.count("*").alias("accounts"), F.sum("revenue").cast(money).alias("revenue"), F.sum("change").cast(money).alias("change")))
    # A few rows per currency are left.
    end = F.max(F.when(F.col("movement") != "lost", F.col("month"))).over(Window.partitionBy("currency"))
    return moves.withColumn("end", end).where("month <= end").drop("end")
