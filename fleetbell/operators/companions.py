"""Co-occurrence analysis of packages upgraded in the same runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.operators.graphs import connected_components
from fleetbell.operators.joins import lookup_join
from fleetbell.operators.ordered import top_n_per_group
from fleetbell.storage import materialize

_PAIR_KEY = ["package_a", "package_b"]


def find_co_upgrade_pairs(changes: DataFrame, min_shared_runs: int) -> DataFrame:
    """Return the package pairs that share at least ``min_shared_runs`` runs, with their run counts and lift."""
    run_packages = _get_run_packages(changes)
    total_runs = run_packages.agg(F.count_distinct("run_id")).scalar()
    lift = (
        F.col("shared_runs").cast("double")
        * total_runs
        / (F.col("runs_a").cast("double") * F.col("runs_b"))
    )
    return _find_frequent_pairs(run_packages, min_shared_runs).withColumn("lift", lift)


def find_co_upgrade_groups(
    changes: DataFrame, min_shared_runs: int, min_shared_percent: int
) -> DataFrame:
    """Return the connected components of co-upgraded packages as ``(package, group_package, group_size)``.

    Two packages are linked if they share at least ``min_shared_runs`` runs, and these make up at least
    ``min_shared_percent`` of the runs that change either. Frequent packages with identical run sets are linked
    to each other and have the same neighbours. Only the one that sorts first is used to generate pairs, which
    keeps the cost of a recurring bulk upgrade linear.
    """
    run_packages = _get_run_packages(changes)
    # Two independent hash sums fingerprint a set of runs without collecting it.
    hash_sums = (
        F.sum(F.xxhash64("run_id", F.lit(seed)).cast("decimal(38)")) for seed in (1, 2)
    )
    packages = run_packages.groupBy("package").agg(
        F.count("*").alias("runs"), F.array(*hash_sums).alias("run_set")
    )
    frequent = materialize(packages.filter(F.col("runs") >= min_shared_runs))
    canonical = frequent.groupBy("run_set").agg(F.min("package").alias("twin"))
    canonical_map = materialize(
        lookup_join(frequent, canonical, ["run_set"]).select("package", "twin")
    )

    deduped = lookup_join(
        run_packages,
        canonical_map.filter("package = twin").select("package"),
        ["package"],
        "left_semi",
    )
    pairs = _find_frequent_pairs(_get_run_packages(deduped), min_shared_runs)
    union_size = F.col("runs_a") + F.col("runs_b") - F.col("shared_runs")
    similar_pairs = pairs.filter(
        F.col("shared_runs") * 100 >= union_size * min_shared_percent
    )
    edges = (
        similar_pairs.select(*_PAIR_KEY)
        .union(canonical_map)
        .union(run_packages.select("package", "package"))
    )
    return connected_components(edges).toDF("package", "group_package", "group_size")


def _get_run_packages(changes: DataFrame) -> DataFrame:
    """Return each run's distinct packages and size. A run is one step's output, so its partition is bounded."""
    run_packages = changes.select("run_id", "package").distinct()
    return materialize(
        run_packages.withColumn(
            "run_size", F.count("*").over(Window.partitionBy("run_id"))
        )
    )


def _find_frequent_pairs(run_packages: DataFrame, min_shared_runs: int) -> DataFrame:
    """Return exact counts for pairs sharing at least ``min_shared_runs`` runs, without enumerating all pairs.

    Uses prefix filtering from set-similarity joins (Chaudhuri et al., 2006). If two packages share k
    runs, the smallest of those is not among the k - 1 largest runs of either. Each package's k - 1
    largest runs are therefore excluded from candidate generation, so rare packages and one-off bulk
    upgrades produce no candidates. The excluded runs are then looked up for the candidate pairs only.
    """
    excluded = top_n_per_group(
        run_packages,
        ["package"],
        min_shared_runs - 1,
        F.desc("run_size"),
        F.asc("run_id"),
    )
    packages = materialize(
        run_packages.groupBy("package")
        .agg(F.count("*").alias("runs"))
        .join(
            excluded.groupBy("package").agg(F.collect_list("run_id").alias("aside")),
            "package",
            "left",
        )
        .withColumn("aside", F.coalesce("aside", F.array()))
    )
    remaining = lookup_join(run_packages, packages, ["package"], "inner").filter(
        "NOT array_contains(aside, run_id)"
    )

    candidates = _count_pairs(remaining)
    for side in "ab":
        package_stats = packages.toDF(*(f"{name}_{side}" for name in packages.columns))
        candidates = lookup_join(
            candidates, package_stats, [f"package_{side}"], "inner"
        )
    probes = candidates.withColumn(
        "run_id", F.explode_outer(F.array_union("aside_a", "aside_b"))
    )
    for side in "ab":
        lookup = run_packages.select(
            "run_id",
            F.col("package").alias(f"package_{side}"),
            F.lit(True).alias(f"has_{side}"),
        )
        probes = lookup_join(probes, lookup, ["run_id", f"package_{side}"])

    counts = probes.groupBy(*_PAIR_KEY, "runs_a", "runs_b").agg(
        F.expr("max(shared_runs) + count_if(has_a AND has_b)").alias("shared_runs")
    )
    return counts.filter(F.col("shared_runs") >= min_shared_runs).select(
        *_PAIR_KEY, "shared_runs", "runs_a", "runs_b"
    )


def _count_pairs(run_packages: DataFrame) -> DataFrame:
    """Count shared runs per package pair.

    As in parallel FP-growth (Li et al., 2008), each run is exploded into one row per package with the
    packages that sort after it. Machines have similar upgrades, so duplicate rows collapse into one weighted
    row, and a large run is distributed across many tasks, before pairs are counted.
    """
    baskets = run_packages.groupBy("run_id").agg(
        F.sort_array(F.collect_list("package")).alias("basket")
    )
    suffixes = (
        baskets.select("basket", F.posexplode("basket").alias("index", "package_a"))
        .groupBy(
            "package_a", F.expr("slice(basket, index + 2, size(basket))").alias("tail")
        )
        .count()
    )
    return (
        suffixes.withColumn("package_b", F.explode("tail"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("shared_runs"))
    )
