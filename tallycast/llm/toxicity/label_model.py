"""A generative model of noisy, correlated voters (labelling functions) given a latent label.

See Ratner et al., "Data programming", NeurIPS 2016. Given the label, each vote depends on at most
one other vote. The dependency tree maximises conditional mutual information (Chow and Liu, 1968),
so correlated voters are not double-counted. The model is fitted by expectation maximisation (EM).
Each iteration needs only sums over the vote pattern counts, so these can be local or distributed.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from tallycast.llm.common.fitting import sigmoid

_STEPS = 100
# Ignore weaker dependencies, which would otherwise absorb signal that the label should explain.
_MIN_CORRELATION = 0.4

# Maps (votes, counts, labels) to a fixed-shape array of sums over the rows.
Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of votes conditioned on the label.

    ``pair_chances[label, i, j, a, b]`` is P(vote i = a, vote j = b | label). ``parents`` holds the
    index of each voter's parent in the dependency tree; a root is its own parent.
    """

    prior: float
    pair_chances: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to vote patterns weighted by ``counts``. Labels are 0, 1, or NaN if unknown."""
        return cls.fit_to_totals(lambda statistic: statistic(votes, counts, labels))

    @classmethod
    def fit_to_totals(cls, total: Callable[[Statistic], np.ndarray]) -> "LabelModel":
        """Fit by EM, using ``total`` to aggregate each statistic over all rows.

        Known labels keep the latent label from drifting away from toxicity, so their total weight
        is at least that of the unlabelled rows. EM is initialised by treating any text with at
        least two votes as toxic.
        """
        n_labelled, n_unlabelled = total(_count_labelled_and_unlabelled)
        unlabelled_ratio = max(1.0, n_unlabelled / n_labelled) if n_labelled else 1.0
        posterior_fn = _initial_posterior
        for _ in range(_STEPS):
            model = cls._best_for(
                total(partial(_expected_pair_counts, posterior_fn, unlabelled_ratio))
            )
            posterior_fn = model.posterior
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        votes = votes.astype(int)
        voters = np.arange(len(self.parents))
        joint_probs = self.pair_chances[:, voters, self.parents]
        is_root = (self.parents == voters)[:, None, None]
        cond_probs = joint_probs / np.where(
            is_root, 1, joint_probs.sum(axis=2, keepdims=True)
        )
        clean, toxic = np.log(cond_probs[:, voters, votes, votes[:, self.parents]]).sum(
            axis=2
        )
        return sigmoid(toxic - clean + np.log(self.prior / (1 - self.prior)))

    @property
    def vote_rates(self) -> np.ndarray:
        """Each voter's positive vote rate on clean texts (row 0) and toxic texts (row 1)."""
        return self.pair_chances[..., 1, 1].diagonal(axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text it flags is toxic."""
        clean, toxic = self.vote_rates * [[1 - self.prior], [self.prior]]
        return toxic / (clean + toxic)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations after controlling for the label."""
        rates = self.vote_rates
        class_covariances = (
            self.pair_chances[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(
            [1 - self.prior, self.prior], class_covariances, axes=1
        )
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    @classmethod
    def _best_for(cls, counts: np.ndarray) -> "LabelModel":
        class_counts = counts[:, 0, 0].sum(axis=(1, 2))
        # Smooth each class with one average pseudo-observation so a voter with no votes is neutral.
        pooled_probs = (counts.sum(axis=0) + 1e-3) / (class_counts.sum() + 4e-3)
        probs = (counts + pooled_probs) / (class_counts + 1)[:, None, None, None, None]
        prior = (class_counts[1] + 0.1) / (class_counts.sum() + 1)

        marginal_product = probs.sum(axis=4, keepdims=True) * probs.sum(
            axis=3, keepdims=True
        )
        mutual_info = (probs * np.log(probs / marginal_product)).sum(axis=(3, 4))
        independent_model = cls(prior, probs, np.arange(counts.shape[1]))
        is_correlated = np.abs(independent_model.correlations) >= _MIN_CORRELATION
        edge_weights = (
            np.tensordot([1 - prior, prior], mutual_info, axes=1) * is_correlated
        )
        return replace(independent_model, parents=_max_spanning_forest(edge_weights))


def _count_labelled_and_unlabelled(
    _: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.bincount(np.isnan(labels), counts, minlength=2)


def _initial_posterior(votes: np.ndarray) -> np.ndarray:
    return np.minimum(votes.sum(axis=1) / 2, 1) ** 2


def _expected_pair_counts(
    believe: Callable[[np.ndarray], np.ndarray],
    surplus: float,
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute the expected joint vote counts for each label and pair of voters (the E-step)."""
    is_labelled = ~np.isnan(labels)
    probs = np.where(is_labelled, labels, believe(votes))
    weights = np.stack([1 - probs, probs]) * np.where(
        is_labelled, counts, counts / surplus
    )
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    return np.einsum("ln,nia,njb->lijab", weights, one_hot, one_hot, optimize=True)


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return parent indices of a maximum spanning tree (Prim), keeping only positive edges."""
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if weights[parent, child] > 0 else child
        ), True
    return parents
