"""Tests that check model computations against reference formulas and finite differences."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemwise.llm.learning import chain
from hemwise.llm.learning.convnet import ConvNet, ConvSettings
from hemwise.llm.learning.descent import softmax
from hemwise.llm.learning.factorization import FactorizationMachine
from hemwise.llm.learning.sampling import collect_examples
from hemwise.llm.learning.sparse import SparseRows
from hemwise.sources.tables import create_local_df


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        columns, matrix[rows, columns], np.searchsorted(rows, range(len(matrix) + 1))
    )


def assert_gradients(weights, gradients, loss_fn, masks=()):
    rng = np.random.default_rng(0)
    for name, weight in weights.items():
        delta = 1e-6 * rng.normal(size=weight.shape) * dict(masks).get(name, 1)
        base_loss = loss_fn()
        weight += delta
        assert loss_fn() - base_loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-2
        ), name
        weight -= delta


@pytest.fixture
def machine():
    normal = np.random.default_rng(1).normal
    shapes = {"bias": 1, "linear": 9, "factors": (3, 9)}
    return FactorizationMachine(
        {name: normal(size=shape) for name, shape in shapes.items()}
    )


@pytest.fixture
def features():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 9)) * (rng.random((12, 9)) < 0.5)
    matrix[[0, 5, 11]] = 0
    return matrix


@pytest.fixture
def network():
    untrained = ConvNet.untrained(
        7, 3, ConvSettings((1, 3), filters_per_width=4, embedding_size=2)
    )
    weights = {
        name: weight.astype(np.float64) for name, weight in untrained.weights.items()
    }
    return ConvNet(weights, untrained.taps)


def test_sum_of_squares_identity_matches_pairwise_sum(machine, features):
    bias, linear, factors = machine.weights.values()
    interactions = sum(
        factors[:, i] @ factors[:, j] * features[:, i] * features[:, j]
        for i, j in combinations(range(9), 2)
    )
    assert machine.logits(to_sparse_rows(features)) == pytest.approx(
        bias + features @ linear + interactions
    )


def test_factorization_machine_gradients_match_finite_differences(machine, features):
    rows = to_sparse_rows(features)
    labels = np.arange(12) % 2
    assert_gradients(
        machine.weights,
        machine.gradients(rows, labels),
        lambda: np.logaddexp(0, (1 - 2 * labels) * machine.logits(rows)).mean(),
    )


def test_convnet_max_pools_filters_of_different_widths(network):
    windows = np.random.default_rng(3).integers(7, size=(40, 9))
    weights = network.weights
    pooled = [
        [
            max(
                weights["embedding"][window[i : i + width]].ravel()
                @ kernel[: 2 * width]
                for i in range(7)
            )
            for width, kernel in zip(
                [1] * 4 + [3] * 4, weights["filters"].T, strict=True
            )
        ]
        for window in windows
    ]
    assert network.logits(windows) == pytest.approx(
        np.maximum(pooled, 0) @ weights["output"]
    )


def test_convnet_gradients_match_finite_differences(network):
    windows = np.random.default_rng(4).integers(7, size=(6, 9))
    labels = np.arange(6) % 3
    assert_gradients(
        network.weights,
        network.gradients(windows, labels),
        lambda: -np.log(softmax(network.logits(windows))[range(6), labels]).mean(),
        masks={"filters": network.taps},
    )


def test_later_chain_links_train_on_out_of_fold_probabilities(monkeypatch):
    # Each row has a unique feature, so a link can only memorize its label.
    rows = to_sparse_rows(np.eye(80))
    labels = np.random.default_rng(5).integers(2, size=(80, 1)).repeat(2, 1)
    tasks, fit_link = [], chain._fit_link
    monkeypatch.setattr(
        chain, "_fit_link", lambda *args: tasks.append(args[0]) or fit_link(*args)
    )
    first_link, _ = chain.fit_chain(
        rows, labels, 80, chain.ChainSettings(min_evidence=0)
    )
    assert (
        (chain.predict_chain_probabilities([first_link], rows) > 0.5) == labels[:, :1]
    ).all()
    assert abs(np.corrcoef(tasks[-1].earlier[:, 0], labels[:, 0])[0, 1]) < 0.4


def test_chain_predicts_rare_label_from_preceding_label():
    # 30 features indicate the first label. The second is set on two of each one's three rows.
    feature_ids = np.arange(300) % 100
    first_label = feature_ids < 30
    labels = np.column_stack(
        [first_label, first_label & (np.arange(300) < 200)]
    ).astype(int)
    rows = to_sparse_rows(np.eye(100)[feature_ids])
    links = chain.fit_chain(
        rows, labels, 100, chain.ChainSettings(folds=300, min_evidence=4.5)
    )
    baseline = chain.fit_chain(
        rows, labels[:, 1:], 100, chain.ChainSettings(min_evidence=4.5)
    )
    assert (
        (chain.predict_chain_probabilities(links, rows)[:, 1] > 0.5) == first_label
    ).all()
    assert (chain.predict_chain_probabilities(baseline, rows) < 0.5).all()


def test_sample_is_bounded_and_ignores_partitioning_duplicates_and_nulls(spark):
    docs_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 2).alias("good"))
    dirty_labels_df = create_local_df(
        spark, [(None, 1), (3, None), (5, 0)] * 50, "doc_id long, good long"
    )
    baseline = collect_examples(docs_df, labels_df, 40, text=F.col("text"))
    perturbed = collect_examples(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(dirty_labels_df),
        40,
        text=F.col("text"),
    )
    assert len(baseline) == 40 and baseline.to_pylist() == perturbed.to_pylist()
    assert all(row["labels"] == [row["doc_id"] % 2] for row in baseline.to_pylist())
