"""Tests for the quality classifier and its conditional random field. Spam text is synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, prose, read_rows
from tests.support import collect_sorted_rows
from unspent.llm import queries
from unspent.llm.crf import FEATURE_LEVELS, Chains, Crf
from unspent.llm.quality import THRESHOLD, QualityModel


def make_low_quality_text(seed: int) -> str:
    return " ".join(f"{word.upper()}###" for word in prose(seed, 30).split())


def test_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    levels = rng.integers(FEATURE_LEVELS, size=(6, 2))
    crf = Crf(rng.normal(size=(3, 2, FEATURE_LEVELS)), 0.7)
    chains = Chains(levels, np.array([1, 0, 5]))
    labels = (1, 0, 0, 1, 1, 0)
    context_windows = [
        (0, 0, 0),
        *((n, max(n - 1, 1), min(n + 1, 5)) for n in range(1, 6)),
    ]
    unary_scores = [
        sum(
            crf.weights[pos, f, levels[n, f]]
            for pos, n in enumerate(window)
            for f in (0, 1)
        )
        for window in context_windows
    ]
    potentials = {
        y: np.exp(
            np.dot(unary_scores, y) - 0.7 * sum(a != b for a, b in pairwise(y[1:]))
        )
        for y in product((0, 1), repeat=6)
    }

    loss, weight_grad, cost_grad = crf.loss_and_gradient(chains, np.array(labels))

    assert crf.marginals(chains) == pytest.approx(
        np.average([*potentials], 0, [*potentials.values()])
    )
    assert loss == pytest.approx(-np.log(potentials[labels] / sum(potentials.values())))
    delta = 1e-7 * rng.normal(size=crf.weights.shape)
    perturbed_loss, *_ = Crf(crf.weights + delta, 0.7 + 1e-7).loss_and_gradient(
        chains, np.array(labels)
    )
    assert perturbed_loss - loss == pytest.approx(
        (weight_grad * delta).sum() + cost_grad * 1e-7, rel=1e-4
    )


def test_held_out_recall_is_high_without_label_leakage(spark, sample_dir, folder_of):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    held_out = {
        n: predicted
        for n, is_held_out, _, predicted in scores
        if is_held_out and n in labels
    }

    for label in (0, 1):
        assert (
            np.mean([held_out[n] == label for n in held_out if labels[n] == label])
            >= 0.9
        )

    flipped_labels_dir = folder_of(
        documents=read_rows(sample_dir, "documents", "doc_id", "text"),
        labels=[
            (n, 1 - label if n in held_out else label) for n, label in labels.items()
        ],
    )
    assert (
        collect_sorted_rows(queries.quality_scores(spark, flipped_labels_dir)) == scores
    )


def test_good_documents_pass_with_one_boilerplate_line(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = queries.fit_quality_model(docs, labels)
    good_docs = docs.join(labels, "doc_id").filter("quality = 1 AND length(text) > 600")

    scores = good_docs.select(
        model.score(F.concat("text", F.lit("\nHome | About | Contact | Login")))
    )

    assert np.mean([score >= THRESHOLD for (score,) in scores.collect()]) >= 0.99


def test_lines_are_classified_individually_and_weighted_by_length(frame_of):
    good_rows = [(n, f"{prose(n, 30)}\n{prose(n + 99, 30)}") for n in range(1, 40, 2)]
    train_rows = [
        *good_rows,
        *(
            (n, f"{make_low_quality_text(n)}\n{make_low_quality_text(n + 99)}")
            for n in range(0, 40, 2)
        ),
    ]
    labels = [*((n, n % 2) for n in range(40)), (1, None), (None, 0), (3, 7), (99, 1)]
    model = QualityModel.fit(frame_of(documents=train_rows), frame_of(labels=labels))
    lines = [
        *(prose(n, 30) for n in range(4)),
        *(make_low_quality_text(n) for n in range(4)),
    ]
    docs = frame_of(documents=[(0, "\n\n".join(lines))])

    score, line_scores = docs.select(
        model.score("text"), model.line_scores("text")
    ).first()

    assert [p > 0.5 for p in line_scores] == [True] * 4 + [False] * 4
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in lines])
    )


def test_without_usable_labels_text_scores_half_and_blank_text_zero(frame_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "A line.\n" * 20_000]),
        (None, "x"),
        (None, "x"),
    ]
    docs = frame_of(documents=rows)

    model = QualityModel.fit(docs, frame_of(labels=[(0, 1), (1, 0)]))

    scored = docs.select("text", model.score("text")).collect()
    assert len(scored) == len(rows)
    assert all(
        score == (0.5 if (text or "").encode().strip() else 0) for text, score in scored
    )
