"""Classifier chains of sparse logistic models (Read, Pfahringer, Holmes and Frank, 2009).

Each classifier predicts one category from a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so their weights reflect
how reliable they are on unseen texts.
"""

from dataclasses import dataclass

import numpy as np

# Minimum G statistic for selecting a term as a feature (a p-value of about 0.0001).
MIN_EVIDENCE = 15.0

# L2 penalties on each term's deviation from the shared term weight, and on all other weights.
_TERM_PENALTY = 0.3
_OTHER_PENALTY = 0.01

# Term density exponents to try; each classifier keeps the best fit. 0 gives binary presence.
_DENSITY_POWERS = (0.0, 0.25, 0.5)

_MAX_DOMINANCE_RATIO = 3
_MAX_STEPS = 50


@dataclass(frozen=True)
class TermPresence:
    """A sparse matrix of term densities for `size` texts, stored as distinct (row, term) pairs."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    densities: np.ndarray


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic model over the terms of a text and the probabilities of earlier categories."""

    intercept: float
    term_weights: np.ndarray
    chain_weights: np.ndarray
    density_power: float = 0.0

    def probabilities(
        self, features: TermPresence, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Predict a probability for each text; `prev_probs` has one column per earlier category."""
        weights = (
            self.term_weights[features.terms] * features.densities**self.density_power
        )
        term_scores = np.bincount(features.rows, weights, features.size)
        return _sigmoid(
            self.intercept + term_scores + (prev_probs * self.chain_weights).sum(axis=1)
        )


def predict_chain(
    classifiers: list[ChainClassifier], features: TermPresence
) -> np.ndarray:
    """Predict probabilities, with one row per text and one column per classifier."""
    probs = np.zeros((features.size, len(classifiers)))
    for i, classifier in enumerate(classifiers):
        probs[:, i] = classifier.probabilities(features, probs[:, :i])
    return probs


def fit_chain(
    features: TermPresence,
    num_terms: int,
    labels: np.ndarray,
    folds: np.ndarray,
    sample_weights: np.ndarray | None = None,
) -> list[ChainClassifier]:
    """Fit one classifier per column of `labels`, whose values are 1, 0, or -1 for unknown.

    `sample_weights` gives the weight of each text and defaults to 1.
    """
    sample_weights = (
        np.ones(features.size) if sample_weights is None else sample_weights
    )
    out_of_fold = np.zeros(labels.shape)
    classifiers = []
    for i, label in enumerate(labels.T):
        prev_probs = out_of_fold[:, :i]
        classifiers.append(
            _fit_classifier(features, num_terms, prev_probs, label, sample_weights)
        )
        for fold in np.unique(folds) if len(classifiers) < labels.shape[1] else ():
            fold_model = _fit_classifier(
                features,
                num_terms,
                prev_probs,
                np.where(folds == fold, -1, label),
                sample_weights,
            )
            out_of_fold[folds == fold, i] = fold_model.probabilities(
                features, prev_probs
            )[folds == fold]
    return classifiers


def g_statistic(pos_counts, neg_counts, pos_total: float, neg_total: float, log=np.log):
    """Compute a term's G statistic from its positive and negative text counts and class totals.

    Uses only arithmetic and `log`, so it works on both NumPy arrays and Spark columns.
    """

    def sum_xlogx(*counts):
        return sum(count * log(count + 1e-9) for count in counts)

    zeros = pos_counts * 0
    total = zeros + (pos_total + neg_total)
    doc_freq = pos_counts + neg_counts
    cells = sum_xlogx(
        pos_counts, neg_counts, pos_total - pos_counts, neg_total - neg_counts, total
    )
    return 2 * (
        cells
        - sum_xlogx(doc_freq, total - doc_freq, zeros + pos_total, zeros + neg_total)
    )


def _fit_classifier(
    features: TermPresence,
    num_terms: int,
    prev_probs: np.ndarray,
    label: np.ndarray,
    sample_weights: np.ndarray,
) -> ChainClassifier:
    """Fit one classifier, scaling terms by class purity and shrinking them toward a shared weight.

    Without shrinkage, a term that mostly co-occurs with other predictive terms would get almost no
    weight, and a text containing only that term would be a false negative (Wang and Manning,
    "Baselines and bigrams", 2012).
    """
    pos_total = sample_weights[label == 1].sum()
    neg_total = sample_weights[label == 0].sum()
    if not (pos_total and neg_total):
        return ChainClassifier(
            np.inf if pos_total else -np.inf,
            np.zeros(num_terms),
            np.zeros(prev_probs.shape[1]),
        )
    pos_counts, neg_counts = (
        np.bincount(
            features.terms,
            (sample_weights * (label == value))[features.rows],
            num_terms,
        )
        for value in (1, 0)
    )
    favors_positive = pos_counts * neg_total > neg_counts * pos_total
    g_scores = favors_positive * g_statistic(
        pos_counts, neg_counts, pos_total, neg_total
    )
    is_selected = (g_scores >= MIN_EVIDENCE) & ~_find_dominated_terms(
        features, label == 1, g_scores
    )
    purity = is_selected * (pos_counts / (pos_counts + neg_counts + 2)) ** 2

    entry_mask = is_selected[features.terms]
    rows = features.rows[entry_mask]
    columns = features.terms[entry_mask]

    def fit_with_power(power: float) -> tuple[ChainClassifier, float]:
        values = purity[columns] * features.densities[entry_mask] ** power
        row_sums = np.bincount(rows, values, features.size)
        dense = np.column_stack([np.ones(features.size), row_sums, prev_probs])
        dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
        weights, loss = _fit_logistic(
            np.append(rows, dense_rows),
            np.append(columns, num_terms + dense_columns),
            np.append(values, dense),
            label,
            sample_weights,
            np.repeat([_TERM_PENALTY, _OTHER_PENALTY], [num_terms, dense.shape[1]]),
        )
        term_offsets, (intercept, shared_weight), chain_weights = np.split(
            weights, [num_terms, num_terms + 2]
        )
        return (
            ChainClassifier(
                float(intercept),
                purity * (shared_weight + term_offsets),
                chain_weights,
                power,
            ),
            loss,
        )

    return min(map(fit_with_power, _DENSITY_POWERS), key=lambda fit: fit[1])[0]


def _find_dominated_terms(
    features: TermPresence, is_positive: np.ndarray, g_scores: np.ndarray
) -> np.ndarray:
    """Flag terms that never occur in a positive text without a much higher-scoring term.

    An example is the harmless words of an offensive text that has many near-duplicates.
    """
    rows = features.rows[is_positive[features.rows]]
    terms = features.terms[is_positive[features.rows]]
    max_scores = np.zeros(features.size)
    np.maximum.at(max_scores, rows, g_scores[terms])
    is_undominated = g_scores[terms] * _MAX_DOMINANCE_RATIO >= max_scores[rows]
    return np.bincount(terms[is_undominated], minlength=len(g_scores)) == 0


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    label: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a sparse L2-regularized logistic regression by Newton-CG; return the weights and loss."""
    masked_sample_weights = sample_weights * (label >= 0)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(label))

    def weighted_rmatvec(vector: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            columns,
            values**power * (vector * masked_sample_weights)[rows],
            len(l2_penalty),
        )

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, matvec(weights) * (1 - 2 * label))
        return (log_losses * masked_sample_weights).sum() + (
            l2_penalty * weights**2
        ).sum() / 2

    weights = np.zeros(len(l2_penalty))
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(matvec(weights))
        curvature = probs * (1 - probs)
        hessian_diag = weighted_rmatvec(curvature, 2) + l2_penalty
        residual = weighted_rmatvec(label - probs) - l2_penalty * weights
        step = np.zeros(len(l2_penalty))
        direction = residual / hessian_diag
        norm_sq = initial_norm_sq = (residual * direction).sum()
        if norm_sq < 1e-6:
            break
        while norm_sq > 1e-2 * initial_norm_sq:
            hessian_product = (
                weighted_rmatvec(curvature * matvec(direction)) + l2_penalty * direction
            )
            step_size = norm_sq / (direction * hessian_product).sum()
            prev_norm_sq = norm_sq
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            norm_sq = (residual**2 / hessian_diag).sum()
            direction = residual / hessian_diag + norm_sq / prev_norm_sq * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights, loss(weights)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
