from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import row_multiset, sample, min_component_ids, table
from tripmart.llm import queries
from tripmart.llm.nn_descent import NNDescentConfig, cluster_embeddings

COLUMNS = ("vec_id", "n_links", "component_id")


def brute_force_components(rows):
    ids, vectors, labels = zip(*rows, strict=True)
    unit_vectors = np.array(vectors, np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    component_ids = min_component_ids(ids, np.argwhere(adjacency).tolist())
    return Counter(
        zip(ids, (adjacency.sum(axis=1) - 1).tolist(), component_ids, strict=True)
    )


def synthetic_embedding_rows():
    """Generate singletons, pairs, cliques, a chain, duplicates, and tight and loose clusters."""
    rng = np.random.default_rng(6)

    def make_cluster(size, spread, centre=None):
        centre = rng.normal(size=32) if centre is None else centre
        return centre / np.linalg.norm(centre) + rng.normal(
            0, spread / 32**0.5, (size, 32)
        )

    angles = 0.15 * np.arange(30)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    adjacent = [
        make_cluster(90, 0.005, np.eye(32)[5] + shift * np.eye(32)[6])
        for shift in (0.08, -0.08)
    ]
    specs = (
        [(1, 0)] * 400
        + [(2, 0.1)] * 60
        + [(12, 0.08), (40, 0.08), (45, 0.14), (500, 0)]
    )
    clusters = [
        chain,
        *adjacent,
        make_cluster(300, 0.05),
        make_cluster(250, 0.13),
        *(make_cluster(*s) for s in specs),
    ]
    vectors = rng.permutation(np.vstack(clusters)).tolist()
    return [
        (vec_id, vector, int(vec_id % 20 == 0)) for vec_id, vector in enumerate(vectors)
    ]


def test_synthetic_clusters_match_brute_force(spark):
    rows = synthetic_embedding_rows()
    result_df = cluster_embeddings(
        table(spark, "embeddings", rows), NNDescentConfig(tile_rows=70)
    )
    assert row_multiset(result_df, *COLUMNS) == brute_force_components(rows)


@pytest.mark.usefixtures("without_broadcasts")
def test_descent_and_larger_neighbour_lists_recover_from_poor_initialization(spark):
    rows = synthetic_embedding_rows()
    config = NNDescentConfig(neighbours=2, most_neighbours=48, block_rows=16)
    result_df = cluster_embeddings(table(spark, "embeddings", rows), config)
    expected = brute_force_components(rows)
    actual = row_multiset(result_df, *COLUMNS)
    true_degrees = {vec_id: degree for vec_id, degree, _ in expected}
    assert all(degree <= true_degrees[vec_id] for vec_id, degree, _ in actual)
    assert (actual & expected).total() >= 0.99 * len(rows)
    assert result_df.first()["audited_recall"] >= 0.99


def test_similarities_near_threshold_use_double_precision(spark):
    rng, rows = np.random.default_rng(8), []

    def add_vectors(angles, label):
        plane = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for angle in angles:
            rows.append(
                (len(rows), ([np.cos(angle), np.sin(angle)] @ plane).tolist(), label)
            )

    for delta in np.linspace(-2e-5, 2e-5, 40):
        add_vectors([0, np.arccos(0.98) + delta], 0)
        add_vectors([0, 0.1, np.arccos(0.98) + delta], 0)
    # Two cluster pairs, whose closest members are just above and just below the threshold.
    for label, delta in ((1, -2e-6), (2, 2e-6)):
        spread = 4e-4 * np.arange(80)
        add_vectors([*-spread, *(np.arccos(0.98) + delta + spread)], label)
    assert row_multiset(
        cluster_embeddings(table(spark, "embeddings", rows)), *COLUMNS
    ) == brute_force_components(rows)


def test_single_edge_merges_large_clusters(spark):
    rng = np.random.default_rng(3)
    size = 3000
    step = np.arccos(0.98) - 1e-4

    def make_cluster(angle, count):
        """Return a centre on the unit circle, then vectors offset orthogonally to its plane."""
        offsets = rng.normal(size=(count, 62))
        offsets *= 0.06 / np.linalg.norm(offsets, axis=1, keepdims=True)
        offsets[0] = 0
        return np.hstack([np.tile([np.cos(angle), np.sin(angle)], (count, 1)), offsets])

    # Two clusters and a singleton connect only via their centres. The last is just out of range.
    clusters = [
        make_cluster(0, size),
        make_cluster(step, size),
        make_cluster(-step, 1),
        make_cluster(2 * step + 2e-4, 500),
    ]
    vectors = np.vstack([*clusters, rng.normal(size=(2000, 64))]).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    degrees = [size + 1, *[size - 1] * (size - 1), size, *[size - 1] * (size - 1), 1]
    expected = Counter((vec_id, degree, 0) for vec_id, degree in enumerate(degrees))
    expected.update((len(degrees) + i, 499, len(degrees)) for i in range(500))
    expected.update(
        (vec_id, 0, vec_id) for vec_id in range(len(degrees) + 500, len(rows))
    )
    actual = row_multiset(
        cluster_embeddings(table(spark, "embeddings", rows)), *COLUMNS
    )
    assert ((actual - expected).total(), actual.total()) == (0, len(rows))


def test_audit_warns_on_zero_recall(spark):
    duplicates_df = table(
        spark, "embeddings", [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0)]
    )
    with pytest.warns(UserWarning, match="only 0.0%"):
        result_df = cluster_embeddings(
            duplicates_df, NNDescentConfig(block_rows=1, attempts=2)
        )
    assert row_multiset(result_df, "audited_recall") == {(0.0,): 2}


def test_isolates_invalid_vectors_and_clusters_null_and_duplicate_ids(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid * 2)]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None)]
    rows += [(3, [1.0, 0.0, 0.0], 0), (4, [1.0, 0.0], 1)]
    singletons = Counter((row[0], 0, row[0]) for row in rows)
    rows += [
        (None, [1.0, 0.0], 0),
        (5, [3e38, 0.0], 0),
        (6, [1e-40, 0.0], 0),
        (6, [1e-40, 0.0], 0),
    ]
    actual = row_multiset(
        cluster_embeddings(table(spark, "embeddings", rows)), *COLUMNS
    )
    assert actual == singletons + Counter(
        [(None, 3, 5), (5, 3, 5), (6, 3, 5), (6, 3, 5)]
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(
        sample(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    actual = row_multiset(
        queries.embedding_duplicates(spark, sample_dir), *COLUMNS, "kept"
    )
    assert actual == Counter((*row, row[0] == row[2]) for row in expected)


def test_empty_input(spark):
    assert cluster_embeddings(table(spark, "embeddings", [])).isEmpty()
