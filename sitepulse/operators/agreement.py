"""Agreement between two count sources on matched pairs: correlation, errors, paired t test, verdicts.

Statistics are one aggregate per group; rank correlation ranks distinct values, not rows, so the overall group
never passes through one ordered window. The two-sided p value of the paired t test uses the regularised
incomplete beta function shipped with Spark (Apache Commons Math), evaluated once per aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import materialised


ALL = "__all__"


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r; NULL with fewer than two pairs or a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / 2).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & (df > 0), beta.cast("double"))


def with_groups(pairs: DataFrame, key: str) -> DataFrame:
    """Each pair once under its own key and once under the overall group."""
    return pairs.withColumn("_grp", F.col(key)).unionByName(pairs.withColumn("_grp", F.lit(ALL)))


def average_ranks(values: DataFrame, c: str, part: str, out: str) -> DataFrame:
    """Rank of every distinct value of ``c`` within ``part``, ties sharing their average rank, as (part, c, out).

    Values are counted per group first (a map-side combined aggregate), so the ordered window runs over distinct
    values only, never over all rows of a group: average rank = values below + (copies + 1) / 2. Missing values
    rank lowest, as they sort first.
    """
    counts = values.groupBy(part, c).agg(F.count(F.lit(1)).alias("_k"))
    below = Window.partitionBy(part).orderBy(F.col(c).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        part, c, (F.coalesce(F.sum("_k").over(below), F.lit(0)) + (F.col("_k") + 1) / 2.0).alias(out)
    )


def with_average_ranks(g: DataFrame, part: str, columns: dict[str, str]) -> DataFrame:
    """``g`` with the average rank of each column (``columns`` maps column to rank column) within ``part``.

    The rank tables hold one row per distinct value and group. They are joined back without a broadcast hint:
    adaptive execution measures them at run time and broadcasts them when small, or splits skewed values when not.
    ``g`` is stored because the rank tables and the result all read it.
    """
    g = materialised(g, "matched-pairs")
    for c, out in columns.items():
        r = average_ranks(g, c, part, out).withColumnsRenamed({part: "_rp", c: "_rv"})
        g = g.join(r, (g[part] == r["_rp"]) & g[c].eqNullSafe(r["_rv"])).drop("_rp", "_rv")
    return g


def statistics(pairs: DataFrame, left_rows: DataFrame, key: str = "location", a: str = "a", b: str = "b") -> DataFrame:
    """Per key and overall (key NULL): n, Pearson, Spearman, MAE, RMSE, MAPE, mean and median difference, t, p,
    and match rate against the left rows before matching."""
    g = with_groups(pairs.select(key, F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")), key)
    g = with_average_ranks(g, "_grp", {"a": "ra", "b": "rb"}).withColumn("d", F.col("a") - F.col("b"))
    s = g.groupBy("_grp").agg(
        F.count(F.lit(1)).alias("n"),
        pearson(F.col("a"), F.col("b")).alias("pearson"),
        pearson(F.col("ra"), F.col("rb")).alias("spearman"),
        F.avg(F.abs("d")).alias("mae"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rmse"),
        F.avg(F.when(F.col("b") != 0, F.lit(100.0) * F.abs("d") / F.col("b"))).alias("mape"),
        F.avg("d").alias("mean_diff"),
        F.median("d").alias("median_diff"),
        F.stddev_samp("d").alias("_sd"),
    )
    t = F.try_divide(F.col("mean_diff"), F.col("_sd") / F.sqrt(F.col("n")))
    t = F.when(F.col("_sd") != 0, t)
    lr = with_groups(left_rows.select(key), key).groupBy("_grp").agg(F.count(F.lit(1)).alias("_left"))
    s = s.join(lr, "_grp", "left")
    return s.select(
        F.when(F.col("_grp") != ALL, F.col("_grp")).alias(key),
        "n", "pearson", "spearman", "mae", "rmse", "mape", "mean_diff",
        F.col("median_diff").cast("double").alias("median_diff"),
        t.alias("t"),
        t_two_sided_p(t, F.col("n") - 1).alias("p"),
        (F.lit(100.0) * F.col("n") / F.col("_left")).alias("match_rate"),
    )


def bland_altman(pairs: DataFrame, key: str = "location", a: str = "a", b: str = "b", diff: str = "diff") -> DataFrame:
    """Pair mean and difference with per-key limits of agreement (mean +- 1.96 sample deviations)."""
    lim = pairs.groupBy(key).agg(F.avg(diff).alias("mean_diff"), F.stddev_samp(diff).alias("_sd"))
    j = pairs.join(lim, key)
    return j.select(
        "*",
        ((F.col(a) + F.col(b)) / 2.0).alias("pair_mean"),
        (F.col("mean_diff") - 1.96 * F.col("_sd")).alias("lower"),
        (F.col("mean_diff") + 1.96 * F.col("_sd")).alias("upper"),
    ).drop("_sd")


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max], the maximum in the last bin; empty bins listed with count 0."""
    rng = values.agg(F.min(column).cast("double").alias("_lo"), F.max(column).cast("double").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    edges = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
    )
    rng = rng.withColumn("_one", F.lit(1))
    v = values.select(F.col(column).cast("double").alias("v"), F.lit(1).alias("_one")).join(F.broadcast(rng), "_one")
    raw = F.floor(F.lit(float(bins)) * (F.col("v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def verdict(stats: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Verbal verdicts from the overall statistics row; without any pair all are insufficient."""
    overall = stats.where(F.col("location").isNull())
    one = stats.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("none"))
    o = one.join(overall, F.lit(True), "left").withColumn("n", F.coalesce("n", "none"))
    few = F.col("n") < min_pairs
    ins = F.lit("insufficient")
    r = F.col("pearson")
    return o.select(
        "n",
        F.when(few, ins).when(r > 0.8, "excellent").when(r > 0.6, "good").otherwise("moderate").alias("correlation"),
        F.when(few, ins).when(F.abs("mean_diff") < 5, "low").otherwise("high").alias("bias"),
        F.when(few, ins).when(F.col("p") > 0.05, "not_significant").otherwise("significant").alias("difference"),
        F.when(few, ins)
        .when((r > 0.7) & (F.col("mape") < 20), "consistent")
        .when(r > 0.5, "moderate")
        .otherwise("low")
        .alias("consistency"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, each over the rows where both are present."""
    aggs, pairs = [], []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
            aggs += [F.count_if(both).alias(f"n_{i}_{j}"), pearson(xv, yv).alias(f"r_{i}_{j}")]
            pairs.append((i, j))
    g = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        rows.append(F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"), F.col(f"n_{i}_{j}").alias("n"), F.col(f"r_{i}_{j}").alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(columns[j]).alias("a"), F.lit(columns[i]).alias("b"), F.col(f"n_{i}_{j}").alias("n"), F.col(f"r_{i}_{j}").alias("r")))
    return g.select(F.explode(F.array(*rows)).alias("m")).select("m.a", "m.b", "m.n", "m.r")
