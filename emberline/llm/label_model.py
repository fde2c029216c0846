"""Generative label model for weak supervision, treating the true label as latent (based on Ratner et al., 2016).

Given the label, each voter (labelling function) may depend on one other voter. The dependencies form a Chow-Liu forest,
learnt jointly with the accuracies by expectation maximisation, so correlated voters are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

from emberline.llm.lasso import logistic

# Smoothing pseudo-counts indexed by label and vote. They encode the prior that a vote is evidence for label 1.
_PSEUDO_COUNTS = np.array([[0.5, 0.01], [0.5, 0.1]])


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``vote_rates[label, voter, parent_vote]`` is the conditional probability of a vote; a root voter is its own parent.
    ``accuracies`` holds the probability that each voter's vote is correct, and ``correlations`` the correlations
    between voters conditional on the label.
    """

    prior: float
    parents: np.ndarray
    vote_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean vote matrix."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            rates = self.vote_rates[:, voter, votes[:, parent].astype(np.intp)]
            log_likelihood_0, log_likelihood_1 = np.log(
                np.where(votes[:, voter], rates, 1 - rates)
            )
            log_odds += log_likelihood_1 - log_likelihood_0
        return logistic(log_odds)


def fit_label_model(
    votes: np.ndarray,
    n_unlabelled: np.ndarray,
    n_labelled: np.ndarray,
    initial_probs: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, with per-row counts ``n_unlabelled`` and ``n_labelled[:, label]``.

    If both classes have labelled examples, these get at least as much total weight as the unlabelled ones, which
    aligns the latent label with the observed labels. Otherwise EM starts from ``initial_probs``, one per row.
    """
    has_both_classes = n_labelled.sum(axis=0).min() > 0
    n_samples = n_unlabelled.sum() + n_labelled.sum()
    n_unlabelled = n_unlabelled * (
        min(1.0, n_labelled.sum() / max(1, n_unlabelled.sum()))
        if has_both_classes
        else 1.0
    )

    def compute_expected_counts(probs: np.ndarray) -> np.ndarray:
        return n_labelled + n_unlabelled[:, None] * np.column_stack([1 - probs, probs])

    model = _m_step(
        votes,
        n_labelled if has_both_classes else compute_expected_counts(initial_probs),
        n_samples,
    )
    probs = model.posterior(votes)
    for _ in range(200):
        model = _m_step(votes, compute_expected_counts(probs), n_samples)
        prev_probs, probs = probs, model.posterior(votes)
        if np.abs(probs - prev_probs).max(initial=0) < 1e-5:
            break
    return model


def _m_step(
    votes: np.ndarray, expected_counts: np.ndarray, n_samples: float
) -> LabelModel:
    """Estimate the maximum-likelihood model, weighting each row of votes by ``expected_counts[row, label]``."""
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(np.float64)
    )
    # Axes: label, voter i, vote of i, voter j, vote of j.
    joint = np.array(
        [(one_hot.T * weights) @ one_hot for weights in expected_counts.T]
    ).reshape(2, n_voters, 2, n_voters, 2)
    marginals = joint[:, :, :, 0].sum(axis=3)
    label_counts = expected_counts.sum(axis=0)
    independent = (
        marginals[:, :, :, None, None]
        * marginals[:, None, None]
        / np.maximum(label_counts, 1e-12).reshape(2, 1, 1, 1, 1)
    )
    mutual_info = (joint * np.log((joint + 1e-12) / (independent + 1e-12))).sum(
        axis=(0, 2, 4)
    )
    # Apply the Bayesian information criterion (BIC) penalty for the two parameters that each dependency adds.
    parents = _maximum_spanning_forest(mutual_info - np.log(n_samples + 2))

    voters = np.arange(n_voters)
    smoothed = marginals + _PSEUDO_COUNTS[:, None]
    marginal_rates = (smoothed[:, :, 1] / smoothed.sum(axis=2))[:, :, None]
    parent_joint = joint[:, voters, :, parents].swapaxes(0, 1)
    conditional_rates = (parent_joint[:, :, 1] + marginal_rates) / (
        parent_joint.sum(axis=2) + 1
    )
    covariances = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return LabelModel(
        prior=float((label_counts[1] + 0.1) / (label_counts.sum() + 1)),
        parents=parents,
        vote_rates=np.clip(
            np.where((parents == voters)[:, None], marginal_rates, conditional_rates),
            1e-15,
            1 - 1e-15,
        ),
        accuracies=smoothed[1, :, 1] / smoothed[:, :, 1].sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
