import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetbell.llm import queries, voronoi
from fleetbell.llm.similarity import drop_near_duplicates, near_duplicate_groups
from fleetbell.llm.sql import get_query_sql
from tests.llm.support import (
    to_multiset,
    lowercase_ascii,
    make_edge_case_documents,
    generate_random_text,
    query_duckdb,
    table,
    split_words,
)


def shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_labels(sets, threshold, is_candidate=lambda a, b: True):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            labels[a] != labels[b]
            and is_candidate(a, b)
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(docs, width, threshold):
    sets = [shingles(text, width) for _, text in docs]
    labels = brute_force_labels(sets, Fraction(str(threshold)))
    id_label_pairs = sorted(
        (
            (doc_id, label)
            for (doc_id, _), label in zip(docs, labels)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_label = {label: doc_id for doc_id, label in id_label_pairs}
    return Counter(
        (doc_id, len(shingle_set), min_id_by_label.get(label))
        for (doc_id, _), shingle_set, label in zip(docs, sets, labels)
    )


def generate_near_duplicates(seed, count):
    """Generate clusters of texts by randomly editing earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    shared_suffix = generate_random_text("shared", 25).split()
    texts = [
        generate_random_text(f"{seed} {cluster}", rng.randint(5, 90)).split()
        + shared_suffix
        for cluster in range(4)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 3)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def found(docs, *args):
    return to_multiset(
        near_duplicate_groups(docs, *args), "doc_id", "n_shingles", "component_id"
    )


@pytest.mark.parametrize("seed", range(8))
def test_similarity_join_within_region_matches_brute_force(seed):
    threshold = Fraction(random.Random(seed).randint(70, 95), 100)
    sets = [
        set(map(hash, shingles(text, 3)))
        for text in generate_near_duplicates(seed, 200)
    ]
    active = np.random.default_rng(seed).random(len(sets)) < (1 if seed % 2 else 0.5)
    labels = voronoi.join(pa.array(map(list, sets)), active, threshold).labels
    active_pair_labels = np.array(
        brute_force_labels(sets, threshold, lambda a, b: active[a] or active[b])
    )
    all_pair_labels = np.array(brute_force_labels(sets, threshold))
    assert (labels == labels[active_pair_labels]).all() and (
        all_pair_labels == all_pair_labels[labels]
    ).all()


@pytest.mark.parametrize(
    ("width", "threshold", "per_task"),
    [(4, 0.85, 250_000), (5, 0.8, 400), (1, 0.93, 300)],
)
def test_clusters_match_brute_force_regardless_of_task_size(
    spark, width, threshold, per_task
):
    docs = list(
        zip(
            random.Random(0).sample(range(1000), 400),
            generate_near_duplicates(width, 400),
        )
    )
    assert found(
        table(spark, docs), width, threshold, per_task
    ) == brute_force_clusters(docs, width, threshold)


def test_threshold_is_inclusive_and_short_texts_match_only_if_equal(spark):
    words = generate_random_text(1, 24).split()
    texts = [
        words[:20],
        words[:23],
        words[5:],
        ["A", "b"],
        ["a", "B"],
        ["b", "a"],
        ["É"],
        ["é"],
    ]
    docs = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert [row[2] for row in sorted(found(table(spark, docs), 4, 0.85))] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
    ]


def test_handles_edge_case_rows(odd_docs):
    assert found(odd_docs, 4, 0.85) == brute_force_clusters(
        make_edge_case_documents(), 4, 0.85
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(make_edge_case_documents())
    )


def test_single_pivot_resolves_dense_near_duplicate_cluster():
    cluster = pa.array([[*range(100), -member] for member in range(500)])
    threshold = Fraction(85, 100)
    pivot_matches, cells = voronoi.split(
        voronoi.SetMetricSpace(cluster, threshold),
        np.ones(500, bool),
        np.arange(4),
        threshold,
    )
    assert pivot_matches[0].all() and not any(active.any() for _, active in cells)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, get_query_sql("near_duplicate_components"))
    assert to_multiset(
        queries.near_duplicate_components(spark, sample_dir)
    ) == to_multiset(expected)
    assert max(expected["group_size"].to_pylist()) > 1


def test_empty_table_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
