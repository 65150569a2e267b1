"""Statistical models over marts and customers: regression, forecast and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.dates import parse_us_date
from petstar.session import ensure_checkpoint_dir


def rating_sales_regression(rep6: DataFrame) -> DataFrame:
    """Least-squares line total_sold = intercept + slope * rating over rep6, with r2 and n.

    Computed from the five running moments in one aggregate; null when n < 2 or rating is constant.
    """
    pts = rep6.select(F.col("rating").cast("double").alias("x"), F.col("total_sold").cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    m = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.try_divide(F.col("cxy"), F.col("vx")))
    r2 = F.when(ok, F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")))
    return m.select(
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )


def monthly_revenue_forecast(flat: DataFrame, horizon: int = 3) -> DataFrame:
    """Next `horizon` months of revenue per store country from a linear trend fitted per country.

    History = monthly revenue per store country over parsed sale dates. The trend is an
    ordinary least-squares line over the month index, fitted with grouped moment aggregates
    (one row per country and month in, one row per country out). Every history ends with the
    latest month of the whole table, and months without sales count as zero revenue, so a
    country that has stopped selling is forecast for the same months as the others.
    """
    monthly = (
        flat.select(
            "store_country",
            F.trunc(parse_us_date("sale_date"), "month").alias("month"),
            "sale_total_price",
        )
        .filter(F.col("month").isNotNull())
        .groupBy("store_country", "month")
        .agg(F.sum("sale_total_price").cast("double").alias("revenue"))
    )
    idx = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    points = monthly.select("store_country", idx.alias("t"), F.coalesce("revenue", F.lit(0.0)).alias("y"))
    latest = points.agg(F.max("t")).first()[0]
    # Months without sales enter as points with y = 0, which add nothing to these sums.
    fit = points.groupBy("store_country").agg(
        F.min("t").alias("t0"),
        F.lit(latest).cast("double").alias("t1"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    n = F.col("t1") - F.col("t0") + 1
    # Sums of t and t^2 over the full span t0..t1 in closed form.
    st = n * (F.col("t0") + F.col("t1")) / 2
    stt = (F.col("t1") * (F.col("t1") + 1) * (2 * F.col("t1") + 1) - (F.col("t0") - 1) * F.col("t0") * (2 * F.col("t0") - 1)) / 6
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * st) / n
    fitted = fit.select("store_country", "t1", slope.alias("slope"), intercept.alias("intercept"), n.alias("history_months"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fitted.select("*", steps)
    t = F.col("t1") + F.col("step")
    month = F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "store_country",
        month.alias("forecast_month"),
        "step",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * t).alias("forecast_revenue"),
        "slope",
        F.col("history_months").cast("int").alias("history_months"),
    )


def customer_segments_kmeans(flat: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers (non-null email) by log spend, sale days, recency and pet type with k-means.

    Features are standardised; pet type, the one of most sale days, is one-hot encoded. Spend may
    be negative (returns): its logarithm keeps the sign. Spark ML's k-means runs
    distributed (k-means|| initialisation, per-partition partial sums each iteration).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    sales = flat.filter(F.col("customer_email").isNotNull()).select(
        F.col("customer_email").alias("email"),
        parse_us_date("sale_date").alias("day"),
        "sale_total_price",
        "customer_pet_type",
    )
    latest = sales.agg(F.max("day")).first()[0]
    per_day = sales.groupBy("email", "day").agg(
        F.sum("sale_total_price").alias("_spent"), F.max("customer_pet_type").alias("_pet")
    )
    customers = per_day.groupBy("email").agg(
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("double").alias("spend"),
        F.count("day").cast("double").alias("frequency"),
        F.max("day").alias("_last"),
        F.mode("_pet", True).alias("pet_type"),
    )
    as_of = F.lit(latest) if latest is not None else F.current_date()
    feats = customers.select(
        "email",
        "spend",
        "frequency",
        F.coalesce(F.datediff(as_of, "_last"), F.lit(9999)).cast("double").alias("recency_days"),
        F.coalesce("pet_type", F.lit("unknown")).alias("pet_type"),
        (F.signum("spend") * F.log1p(F.abs("spend"))).alias("log_spend"),
    )
    ensure_checkpoint_dir(flat.sparkSession)
    feats = feats.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="pet_type", outputCol="_pet_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_pet_idx"], outputCols=["_pet_vec"]),
            VectorAssembler(inputCols=["log_spend", "frequency", "recency_days"], outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_num_std", "_pet_vec"], outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "email", "spend", "frequency", "recency_days", "pet_type", F.col("segment").cast("int").alias("segment")
    )
