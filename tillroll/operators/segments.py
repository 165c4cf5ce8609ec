"""Groups of similar buyers, learnt from how recently, how often and for how much they bought."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, as_of_date, as_of_literal
from tillroll.operators.summaries import delivered
from tillroll.sources.files import settle

FEATURES = ("recency", "frequency", "money")


def buyers(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per customer with a dated Delivered order up to ``as_of``: days since the latest, orders and spend."""
    return (delivered(orders).where(F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of_literal(as_of)))
            .groupBy("customer_id")
            .agg(F.datediff(as_of_date(as_of), F.to_date(F.max("order_date"))).alias("recency_days"),
                 F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("spend")))


def customer_segments(orders: DataFrame, as_of: datetime | None = None, k: int = 5, sample: int = 20_000) -> DataFrame:
    """Sort buyers into ``k`` learnt segments, numbered by falling mean spend.

    The features are days since the last order and the logarithms of orders and spend,
    each scaled to mean 0 and deviation 1 over all buyers.  The centres are learnt from up to ``sample`` buyers,
    picked by a hash of their id; then every buyer joins the nearest centre.  Fewer
    than ``k`` different buyers make fewer segments.  Learning looks at the buyers several
    times, so they are stored once and the orders are read only for that.
    """
    known = settle(buyers(orders, as_of), "buyers")
    raw = known.select("*", F.col("recency_days").cast("double").alias("recency"), F.log1p("orders").alias("frequency"),
                       F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("money"))
    # Rounded, so that the order in which partitions add up leaves no trace.
    scale = raw.agg(*[F.round(f(c), 9).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.mean, F.stddev_pop)]).first()
    scaled = raw.withColumns({c: (F.col(c) - F.lit(scale[f"mean_{c}"])) / F.lit(scale[f"stddev_pop_{c}"] or 1.0)
                              for c in FEATURES})
    few = scaled.orderBy(F.xxhash64("customer_id"), "customer_id").limit(sample).select(*FEATURES)
    few = few.coalesce(1).sortWithinPartitions(*FEATURES)
    if few.isEmpty():
        return known.withColumn("segment", F.lit(None).cast("int"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(few)
    centres = KMeans(k=k, seed=7, maxIter=100, tol=1e-6).fit(vectors).clusterCenters()
    distances = [F.struct(sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(FEATURES, centre)).alias("far"),
                          F.lit(i).alias("group")) for i, centre in enumerate(centres)]
    grouped = scaled.withColumn("group", F.array_min(F.array(*distances))["group"]).drop(*FEATURES)
    spend = grouped.groupBy("group").agg(F.mean("spend").alias("mean")).collect()  # one row per segment
    order = sorted(spend, key=lambda r: (-r["mean"], r["group"]))
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order, 1) for x in (r["group"], i)])
    return grouped.select("customer_id", "recency_days", "orders", "spend", number[F.col("group")].alias("segment"))
