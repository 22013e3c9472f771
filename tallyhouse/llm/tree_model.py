"""A tree-structured conditional random field with exact marginals via sum-product message passing.

Computation is vectorized across all trees in a batch, one depth level at a time.
"""

from dataclasses import dataclass

import numpy as np


class Forest:
    """Trees stored contiguously, with parents indexed before children. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.depths = depths
        self.roots = np.flatnonzero(depths == 0)
        self.trees = np.cumsum(depths == 0) - 1
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(nodes_by_depth, np.cumsum(np.bincount(depths))[:-1])[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inside(self, is_marked: np.ndarray) -> np.ndarray:
        """Return whether each node or one of its ancestors is marked."""
        result = is_marked.copy()
        for level in self.levels:
            result[level] |= result[self.parents[level]]
        return result

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the maximum of `values` over its entire tree."""
        return np.maximum.reduceat(values, self.roots)[self.trees]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``features @ weights`` for a node, ``pairs[parent, child]`` for an edge."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the expected counts of parent-child state pairs."""
        logits = features @ self.weights
        potentials = np.exp(self.pairs)
        subtree_beliefs = np.empty_like(logits)
        messages = np.empty_like(logits)
        for level in reversed(forest.levels):
            subtree_beliefs[level] = _softmax(logits[level])
            messages[level] = subtree_beliefs[level] @ potentials.T
            np.add.at(logits, forest.parents[level], np.log(messages[level]))

        beliefs = np.empty_like(logits)
        pair_counts = np.zeros_like(potentials)
        beliefs[forest.roots] = _softmax(logits[forest.roots])
        for level in forest.levels:
            parent_messages = beliefs[forest.parents[level]] / messages[level]
            beliefs[level] = subtree_beliefs[level] * (parent_messages @ potentials)
            pair_counts += potentials * (parent_messages.T @ subtree_beliefs[level])
        return beliefs, pair_counts

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        prior_strength: float,
    ) -> "TreeModel":
        """Return a model trained with AdaGrad to maximize the mean per-tree log likelihood of `labels`.

        The current parameters are both the starting point and the mean of a Gaussian prior weighted
        by `prior_strength`, so weights with no signal in the training data remain unchanged.
        """
        observed = np.eye(len(self.pairs))[labels]
        children = np.flatnonzero(forest.depths)
        observed_pairs = observed[forest.parents[children]].T @ observed[children]
        prior = np.vstack([self.weights, self.pairs])
        params = prior.copy()
        grad_sq_sum = np.full_like(prior, 1e-2)
        model = self
        for _ in range(n_steps):
            beliefs, pair_counts = model.marginals(forest, features)
            likelihood_grad = np.vstack(
                [features.T @ (observed - beliefs), observed_pairs - pair_counts]
            )
            grad = likelihood_grad / len(forest.roots) - prior_strength * (
                params - prior
            )
            grad_sq_sum += grad**2
            params = params + 0.5 * grad / np.sqrt(grad_sq_sum)
            model = TreeModel(*np.split(params, [len(self.weights)]))
        return model
