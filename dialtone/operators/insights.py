"""Behavioural analytics on callers: segments, forecasts and nuisance scores.

Features are built with aggregates over the keyed call table; the only
model fitting is Spark ML's distributed k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, is_month_key, month_from_index, month_index, month_of
from dialtone.sources.workspace import materialize

SHORT_CALL_S = 30
NIGHT_HOURS = (22, 6)


def caller_features(calls: DataFrame) -> DataFrame:
    """Per caller: ``calls, months, calls_per_month, avg_duration_s, partners, night_share, short_share``.

    Night calls start from 22:00 to 05:59; short calls last under 30 seconds.
    Months are counted from the call-time text, so an unreadable time still
    counts as activity in its month.
    """
    hour = F.hour(call_timestamp("calltime"))
    night = (hour >= NIGHT_HOURS[0]) | (hour < NIGHT_HOURS[1])
    # Written once, since both partners and months are counted from it.
    per_month = materialize(calls.sparkSession, calls.groupBy("caller", "callee", month_of("calltime").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("duration_s")).alias("dur"),
        F.count("duration_s").alias("timed"),
        F.sum(night.cast("int")).alias("night"),
        F.sum((F.col("duration_s") < SHORT_CALL_S).cast("int")).alias("short"),
    ), "behaviour/months")
    per_pair = per_month.groupBy("caller", "callee").agg(*[F.sum(c).alias(c) for c in ("n", "dur", "timed", "night", "short")])
    months = per_month.select("caller", "month").distinct().groupBy("caller").agg(F.count(F.lit(1)).alias("months"))
    feats = per_pair.groupBy("caller").agg(
        F.sum("n").alias("calls"),
        F.count(F.lit(1)).alias("partners"),
        F.sum("dur").alias("dur"),
        F.sum("timed").alias("timed"),
        F.sum("night").alias("night"),
        F.sum("short").alias("short"),
    )
    out = feats.join(months, "caller")
    return out.select(
        "caller",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("months").cast("bigint").alias("months"),
        (F.col("calls") / F.col("months")).alias("calls_per_month"),
        F.when(F.col("timed") > 0, F.col("dur") / F.col("timed")).alias("avg_duration_s"),
        F.col("partners").cast("bigint").alias("partners"),
        (F.coalesce(F.col("night"), F.lit(0)) / F.col("calls")).alias("night_share"),
        F.when(F.col("timed") > 0, F.coalesce(F.col("short"), F.lit(0)) / F.col("timed")).alias("short_share"),
    )


def behavior_clusters(calls: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment callers by behaviour with k-means on standardised log-scaled features.

    Columns: the feature columns of :func:`caller_features` plus ``segment``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # The scaler and every round of k-means read the features again.
    feats = materialize(calls.sparkSession, caller_features(calls), "behaviour/features")
    model_in = feats.select(
        "*",
        F.log1p("calls_per_month").alias("_v"),
        F.log1p(F.coalesce("avg_duration_s", F.lit(0.0))).alias("_d"),
        F.log1p("partners").alias("_p"),
        F.col("night_share").alias("_n"),
        F.coalesce("short_share", F.lit(0.0)).alias("_s"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_v", "_d", "_p", "_n", "_s"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    fitted = pipeline.fit(model_in)
    return fitted.transform(model_in).select(*feats.columns, F.col("segment").cast("int"))


def volume_forecast(keys: DataFrame) -> DataFrame:
    """Next month's call count per caller from a least-squares trend over past months.

    Columns: ``caller, first_month, last_month, forecast_month, months, mean_calls, trend, forecast_calls``.
    Months are the valid ``yyyyMM`` keys; the series of every caller runs from
    its first active month to the last month in the data, with silent months
    counting as zero.  The zeros are added in closed form (sums of ``x`` and
    ``x^2`` over the span), so no dense month grid is built.  The forecast is
    the fitted line one month past the end, never below zero.
    """
    monthly = keys.where(is_month_key(month_of("calltime"))).groupBy(
        "caller", month_index(month_of("calltime")).alias("x")
    ).agg(F.count(F.lit(1)).cast("double").alias("y"))
    # Written once, since both the per-caller sums and the data's last month read it.
    monthly = materialize(keys.sparkSession, monthly, "forecast/monthly")
    sums = monthly.groupBy("caller").agg(
        F.min("x").alias("first_x"), F.max("x").alias("top_x"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    # The last month of the data: a scalar subquery over the per-caller sums.
    span = sums.withColumn("last_x", sums.agg(F.max("top_x")).scalar())
    # Time is measured from each caller's first month (t = 0 .. b) to keep the sums small.
    b = (F.col("last_x") - F.col("first_x")).cast("double")
    n = b + 1
    st = b * n / 2
    stt = b * (b + 1) * (2 * b + 1) / 6
    sty = F.col("sxy") - F.col("first_x") * F.col("sy")
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * sty - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * st) / n
    forecast = F.greatest(intercept + slope * (b + 1), F.lit(0.0))
    return span.select(
        "caller",
        month_from_index("first_x").alias("first_month"),
        month_from_index("last_x").alias("last_month"),
        month_from_index(F.col("last_x") + 1).alias("forecast_month"),
        n.cast("int").alias("months"),
        (F.col("sy") / n).alias("mean_calls"),
        slope.alias("trend"),
        forecast.alias("forecast_calls"),
    )


def nuisance_scores(calls: DataFrame, min_partners: int = 1) -> DataFrame:
    """Score callers that reach many different, unrelated numbers with short calls.

    Columns: ``tel, calls, partners, short_share, callback_share, repeat_rate, score``.

    * ``partners``: distinct numbers called.
    * ``short_share``: share of timed calls under 30 seconds.
    * ``callback_share``: share of called numbers that ever called back.
    * ``repeat_rate``: calls per partner; nuisance callers rarely call twice.

    ``score = log1p(partners) * short_share * (1 - callback_share) / repeat_rate``;
    higher is more suspicious.  Call-backs are found by folding each pair
    onto its unordered form, so no self-join of the pair table is needed.
    """
    per_pair = calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("duration_s").alias("timed"),
        F.sum((F.col("duration_s") < SHORT_CALL_S).cast("int")).alias("short"),
    )
    a = F.least("caller", "callee")
    b = F.greatest("caller", "callee")
    forward = F.col("caller") == a
    folded = per_pair.groupBy(a.alias("a"), b.alias("b")).agg(
        *[F.sum(F.when(forward, F.col(c))).alias(f"ab_{c}") for c in ("n", "timed", "short")],
        *[F.sum(F.when(~forward, F.col(c))).alias(f"ba_{c}") for c in ("n", "timed", "short")],
    )
    both_ways = F.col("ab_n").isNotNull() & F.col("ba_n").isNotNull() & (F.col("a") != F.col("b"))
    sides = F.array(
        F.struct(F.col("a").alias("tel"), F.col("ab_n").alias("n"), F.col("ab_timed").alias("timed"),
                 F.col("ab_short").alias("short"), both_ways.cast("int").alias("back")),
        F.struct(F.col("b").alias("tel"), F.col("ba_n").alias("n"), F.col("ba_timed").alias("timed"),
                 F.col("ba_short").alias("short"), both_ways.cast("int").alias("back")),
    )
    directed = folded.select(F.inline(sides)).where(F.col("n").isNotNull())
    per_caller = directed.groupBy("tel").agg(
        F.sum("n").alias("calls"),
        F.count(F.lit(1)).alias("partners"),
        F.sum("back").alias("callbacks"),
        F.sum("timed").alias("timed"),
        F.sum("short").alias("short"),
    ).where(F.col("partners") >= min_partners)
    short_share = F.when(F.col("timed") > 0, F.col("short") / F.col("timed")).otherwise(F.lit(0.0))
    callback_share = F.col("callbacks") / F.col("partners")
    repeat_rate = F.col("calls") / F.col("partners")
    score = F.log1p("partners") * short_share * (1 - callback_share) / repeat_rate
    return per_caller.select(
        "tel",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("partners").cast("bigint").alias("partners"),
        short_share.alias("short_share"),
        callback_share.alias("callback_share"),
        repeat_rate.alias("repeat_rate"),
        score.alias("score"),
    )
