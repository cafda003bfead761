"""Topic clustering for the messages that trigger alerts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.text import ascii_lower
from fleetbell.operators.ordered import top_n_per_group
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.storage import materialize

# Keywords used to label each topic with a readable kind. They do not affect the clustering.
KIND_KEYWORDS = {
    "all_clear": {"restored"},
    "bill": {"bill", "invoice"},
    "advert": {"voucher", "offer", "discount"},
    "planned_work": {"planned", "scheduled", "maintenance", "will", "may"},
    "fault": {
        "fault",
        "lost",
        "down",
        "shut",
        "crews",
        "ticket",
        "feeder",
        "tanker",
        "estimate",
        "stays",
    },
}

_NUM_FEATURES = 1 << 14
_NUM_TOP_TERMS = 6
_MAX_ITERATIONS = 10
_SEEDING_ROWS = 20_000


def assign_topics(matches: DataFrame, num_topics: int) -> DataFrame:
    """Cluster matches into at most ``num_topics`` topics, assigning ``topic_id``, ``topic_terms`` and ``kind``.

    Runs k-means on L2-normalized binary bag-of-words vectors. There is no IDF weighting, so messages from
    one template cluster together regardless of the places and causes they mention. Feature hashing keeps
    every word and bounds the model size without a vocabulary.
    """
    tokenized = materialize(
        matches.select(*MESSAGE_KEY, _extract_content_words().alias("words"))
    )
    doc_counts = materialize(tokenized.groupBy("words").count())
    model = (
        _fit_kmeans(_vectorize(doc_counts), num_matches, num_topics)
        if (num_matches := tokenized.count())
        else None
    )

    def with_topic(df: DataFrame) -> DataFrame:
        return (
            model.transform(_vectorize(df))
            if model
            else df.withColumn("topic_id", F.lit(0))
        )

    labelled = with_topic(tokenized).join(
        F.broadcast(_describe_topics(with_topic(doc_counts))), "topic_id", "left"
    )
    defaults = {"topic_terms": "", "kind": "other"}
    return labelled.select(*MESSAGE_KEY, "topic_id", "topic_terms", "kind").fillna(
        defaults
    )


def _extract_content_words() -> Column:
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english")).difference(
        *KIND_KEYWORDS.values()
    )
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(r"\p{L}{3,}"), 0)
    return F.array_except(words, F.split(F.lit(" ".join(sorted(stop_words))), " "))


def _vectorize(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="present"
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(df)
    )


def _fit_kmeans(
    doc_counts: DataFrame, num_matches: int, num_topics: int
) -> KMeansModel:
    """Fit k-means on the distinct documents, weighted by ``count``; there are far fewer of these than matches.

    Centroid initialization ignores weights, so a frequent document's weight is split across several
    rows. Only the row solver handles fewer distinct documents than topics.
    """
    num_copies = F.ceil(F.col("count") / num_matches * _SEEDING_ROWS).cast("int")
    weighted = doc_counts.withColumn(
        "weight", F.explode(F.array_repeat(F.col("count") / num_copies, num_copies))
    )
    return KMeans(
        k=num_topics,
        seed=1,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        weightCol="weight",
        predictionCol="topic_id",
    ).fit(weighted)


def _describe_topics(doc_counts: DataFrame) -> DataFrame:
    """Return each topic's top terms and the first kind whose total keyword weight exceeds half the top term's."""
    by_term = doc_counts.withColumn("word", F.explode("words")).groupBy(
        "topic_id", "word"
    )
    weights = materialize(
        by_term.agg(
            F.round(F.sum(F.col("count") / F.sqrt(F.size("words"))), 6).alias("weight")
        )
    )
    top_terms = top_n_per_group(
        weights, ["topic_id"], _NUM_TOP_TERMS, F.desc("weight"), F.asc("word")
    )
    terms = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    )

    def matches_kind(keywords: set[str]) -> Column:
        return (
            F.sum(F.when(F.col("word").isin(*sorted(keywords)), F.col("weight")))
            > F.max("weight") / 2
        )

    kind = F.coalesce(
        *(
            F.when(matches_kind(keywords), name)
            for name, keywords in KIND_KEYWORDS.items()
        )
    )
    kinds = weights.groupBy("topic_id").agg(kind.alias("kind"))
    return (
        top_terms.groupBy("topic_id")
        .agg(terms.alias("topic_terms"))
        .join(kinds, "topic_id")
    )
