import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from stepfree.learning.vectors import SparseEntries, SparseMatrix
from tests.support import plain_model as plain
from tests.support.tables import load


def design_matrix(model: plain.ReferenceModel, texts: list[str]) -> np.ndarray:
    vectors = map(model.vector, texts)
    return np.array(
        [[*[vector.get(term, 0) for term in model.idf], 1] for vector in vectors]
    )


def objective_lower_bound(gram: np.ndarray, targets: np.ndarray) -> float:
    """Compute a tight lower bound on the SVM objective using dual coordinate ascent."""
    hessian = gram * np.outer(targets, targets) + np.eye(len(targets)) / 2
    dual = np.zeros(len(targets))
    for epoch in range(40):
        for i in np.random.default_rng(epoch).permutation(len(targets)):
            dual[i] = max(0, dual[i] + (1 - hessian[i] @ dual) / hessian[i, i])
    return dual.sum() - dual @ hessian @ dual / 2


def assert_objective_near_minimum(
    model_dir: str, summary_df, examples: list[tuple[str, list[str]]]
) -> None:
    model = plain.ReferenceModel(model_dir)
    texts = [text for text, _ in examples]
    features = design_matrix(model, texts)
    scores = [model.scores(text) for text in texts]
    gram = features @ features.T
    for name, positive_rows, objective, _ in summary_df.collect():
        targets = np.array([1 if name in labels else -1 for _, labels in examples])
        weights = [
            e["weight"]
            for entries in model.weights.values()
            for e in entries
            if e["violation_name"] == name
        ]
        hinge_losses = np.maximum(0, 1 - targets * [score[name] for score in scores])
        recomputed_objective = (
            np.square([*weights, model.intercepts[name]]).sum() / 2
            + hinge_losses @ hinge_losses
        )
        assert positive_rows == (targets > 0).sum()
        assert objective == pytest.approx(recomputed_objective, rel=1e-5)
        assert (
            1 - 1e-9
            <= recomputed_objective / objective_lower_bound(gram, targets)
            <= 1.01
        )


def exact_minimum(gram: np.ndarray, targets: np.ndarray, num_copies: int) -> float:
    """Compute the optimal SVM objective by maximizing the dual with an active-set method."""
    hessian = gram * np.outer(targets, targets) + np.eye(len(targets)) / (
        2 * num_copies
    )
    active = np.ones(len(targets), bool)
    for _ in range(200):
        dual = np.zeros(len(targets))
        dual[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], np.ones(active.sum())
        )
        violates_kkt = np.where(active, dual < 0, hessian @ dual < 1 - 1e-9)
        if not violates_kkt.any():
            return dual.sum() / 2
        active ^= violates_kkt
    raise AssertionError("no exact solution")


def make_phrase_examples(count: int) -> list[tuple[str, list[str]]]:
    """Generate texts from overlapping phrases, with noisy labels based on the first phrase."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    phrases = [" ".join(rng.sample(words, rng.randrange(2, 7))) for _ in range(30)]
    zipf_weights = [1 / (rank + 1) for rank in range(30)]
    samples = [rng.choices(range(30), zipf_weights, k=5) for _ in range(count)]
    return [
        (
            " ".join(phrases[p] for p in phrase_ids),
            ["abc"[phrase_ids[rng.random() < 0.2] % 3]],
        )
        for phrase_ids in samples
    ]


def newton_minimum(features: np.ndarray, targets: np.ndarray) -> float:
    """Compute the optimal SVM objective using Newton steps until the active set is stable."""
    active = np.ones(len(targets), bool)
    for _ in range(100):
        active_rows = features[active]
        weights = np.linalg.solve(
            np.eye(len(active_rows.T)) / 2 + active_rows.T @ active_rows,
            targets[active] @ active_rows,
        )
        hinge_losses = np.maximum(0, 1 - targets * (features @ weights))
        if (active == (hinge_losses > 0)).all():
            return weights @ weights / 2 + hinge_losses @ hinge_losses
        active = hinge_losses > 0
    raise AssertionError("no exact solution")


def test_sparse_matrix_multiplication_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 5000)) * (
        rng.random((300, 5000)) < rng.random((300, 1)) ** 6
    )
    rhs = rng.random((5000, 3))
    sparse = SparseMatrix(
        SparseEntries(*np.nonzero(dense), dense[dense > 0]), len(dense)
    )
    assert sparse.times(rhs) == pytest.approx(dense @ rhs)
