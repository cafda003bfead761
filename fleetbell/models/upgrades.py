"""Models for upgrade failure risk and duration."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.times import MICROS_PER_SECOND, micros_between
from fleetbell.models import logistic
from fleetbell.operators.joins import salted_lookup_join

_L2_PENALTY = 2.0


def build_upgrade_features(changes: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per upgrade, with the feature ``tokens`` available once its changes are announced.

    Tokens cover the packages, their new versions, the machine and platform, and cumulative log2
    buckets of the package count.
    """
    upgrades = changes.groupBy("run_id", "store_id", "started_at", "exit_code").agg(
        F.collect_set(F.format_string("package %s", "package")).alias("packages"),
        F.collect_set(F.format_string("release %s %s", "package", "new_version")).alias(
            "releases"
        ),
    )
    machine_tokens = F.array(
        F.format_string("store %s", "store_id"),
        F.format_string("platform %s", "platform"),
    )
    size_buckets = F.sequence(F.lit(0), F.log2(F.size("packages")).cast("int"))
    size_tokens = F.transform(
        size_buckets, lambda bucket: F.format_string("size %s", bucket)
    )
    tokens = F.sort_array(F.concat("packages", "releases", machine_tokens, size_tokens))
    with_platform = salted_lookup_join(
        upgrades, stores.select("store_id", "platform"), ["store_id"], salt_by="run_id"
    )
    return with_platform.select(
        "run_id", "started_at", "exit_code", tokens.alias("tokens")
    )


def train_failure_model(upgrades: DataFrame, models_dir: str) -> str:
    """Train a failure model on finished upgrades from :func:`build_upgrade_features` and return its saved path."""
    examples = upgrades.filter("exit_code IS NOT NULL").selectExpr(
        "tokens", "int(exit_code != 0) AS label"
    )
    return logistic.train(examples, models_dir, _L2_PENALTY)


def predict_failure_risk(upgrades: DataFrame, model_path: str) -> DataFrame:
    """Score the output of :func:`build_upgrade_features` with each upgrade's failure probability, ``risk``."""
    return logistic.predict(upgrades, model_path, "risk")


def evaluate_failure_model(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the scored upgrades that finished: runs, failures, Brier score and ROC AUC."""
    outcomes = scored.filter("exit_code IS NOT NULL").selectExpr(
        "risk", "int(exit_code != 0) AS failed"
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="failed"
    ).evaluate(outcomes)
    return outcomes.agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("failed") == 1).alias("failures"),
        F.avg((F.col("risk") - F.col("failed")) ** 2).alias("brier_score"),
        F.when(F.min("failed") < F.max("failed"), roc_auc).alias("roc_area"),
    )


def fit_duration_model(changes: DataFrame, stores: DataFrame) -> DataFrame:
    """Fit a least-squares regression of upgrade seconds on change count per platform, and report its RMSE.

    Upgrades are pre-aggregated to a count, mean and variance per platform and size. The residual error is then
    computed from sums of squares, which avoids both a second pass and catastrophic cancellation.
    """
    seconds = (micros_between("started_at", "ended_at") / MICROS_PER_SECOND).alias(
        "seconds"
    )
    upgrades = (
        changes.filter("ended_at IS NOT NULL")
        .groupBy("run_id", "store_id", seconds)
        .agg(F.count("*").alias("x"))
    )
    stats_by_size = (
        salted_lookup_join(
            upgrades,
            stores.select("store_id", "platform"),
            ["store_id"],
            salt_by="run_id",
        )
        .groupBy("platform", "x")
        .agg(
            F.count("*").alias("n"),
            F.avg("seconds").alias("y"),
            F.var_pop("seconds").alias("spread"),
        )
    )
    n, x, y, dx, dy, slope = map(F.col, ("n", "x", "y", "dx", "dy", "slope"))

    def weighted_mean(value: Column) -> Column:
        platform_window = Window.partitionBy("platform")
        return F.sum(n * value).over(platform_window) / F.sum(n).over(platform_window)

    centred = stats_by_size.withColumns(
        {"dx": x - weighted_mean(x), "dy": y - weighted_mean(y)}
    )
    fitted = centred.withColumn(
        "slope", F.try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx))
    )
    return fitted.groupBy("platform").agg(
        F.sum(n).alias("runs"),
        (F.sum(n * (y - slope * x)) / F.sum(n)).alias("base_seconds"),
        F.max(slope).alias("seconds_per_package"),
        F.sqrt(F.sum(n * (F.col("spread") + (dy - slope * dx) ** 2)) / F.sum(n)).alias(
            "rmse_seconds"
        ),
    )
