"""A linear-chain conditional random field (CRF) that labels lines as content or boilerplate.

The score of a label sequence is ``features @ weights`` for each content line, plus a transition
score for each pair of adjacent labels.
"""

from typing import NamedTuple

import numpy as np

from coverline.llm import ragged

_CHAIN_LINES = 32


class LineCrf(NamedTuple):
    """CRF parameters. ``transitions[a, b]`` scores label ``b`` after label ``a``; 1 is content."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each document and return a boolean mask of content lines."""
        scores = (features @ self.weights).tolist()
        bounds = offsets.tolist()
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions.tolist()
        )
        labels = np.zeros(len(scores), bool)
        for start, end in zip(bounds, bounds[1:], strict=False):
            if start == end:
                continue
            boilerplate_score = 0.0
            content_score = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                to_boilerplate = (
                    boilerplate_score + stay_boilerplate,
                    content_score + leave_content,
                )
                to_content = (
                    boilerplate_score + enter_content,
                    content_score + stay_content,
                )
                backpointers.append(
                    (
                        to_boilerplate[1] >= to_boilerplate[0],
                        to_content[1] >= to_content[0],
                    )
                )
                boilerplate_score = max(to_boilerplate)
                content_score = max(to_content) + score
            path = [content_score >= boilerplate_score]
            for previous_labels in reversed(backpointers):
                path.append(previous_labels[path[-1]])
            labels[start:end] = path[::-1]
        return labels

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        prior_strength: float = 0.002,
        n_iterations: int = 150,
    ) -> "LineCrf":
        """Return the maximum a posteriori CRF under a Gaussian prior centred on this model.

        ``prior_strength`` is the weight of the prior relative to an average line. Long documents
        are split into short chains so that all chains can be processed in one vectorized batch.
        """
        if not len(labels):
            return self
        chain_indices, mask = _build_chain_indices(offsets)
        one_hot = np.eye(2)[labels.astype(int)][chain_indices]
        pair_mask = mask[1:, :, None, None]
        observed_transitions = (
            one_hot[:-1, :, :, None] * one_hot[1:, :, None, :] * pair_mask
        ).sum(axis=(0, 1))
        line_features = features[chain_indices[mask]]

        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior.copy()
        velocity = np.zeros_like(prior)
        model = self
        for _ in range(n_iterations):
            content_probs, pair_probs = model.marginals(
                (features @ model.weights)[chain_indices], mask
            )
            weight_gradient = (one_hot[..., 1] - content_probs)[mask] @ line_features
            transition_gradient = observed_transitions - (pair_probs * pair_mask).sum(
                axis=(0, 1)
            )
            gradient = np.concatenate(
                [weight_gradient, transition_gradient.ravel()]
            ) / len(labels)
            velocity = 0.9 * velocity + gradient - prior_strength * (params - prior)
            params = params + velocity
            model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def marginals(
        self, scores: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(content) and pairwise label marginals by forward-backward over (line, chain)."""
        content_probs = 0.5 + 0.5 * np.tanh(np.clip(scores, -30, 30) / 2)
        emissions = np.stack([1 - content_probs, content_probs], axis=-1)
        potentials = np.exp(self.transitions) * emissions[1:, :, None, :]
        potentials = np.where(mask[1:, :, None, None], potentials, np.eye(2))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for line, potential in enumerate(potentials):
            forward[line + 1] = _normalize_pairs(
                np.einsum("ca,cab->cb", forward[line], potential)
            )
        for line in reversed(range(len(potentials))):
            backward[line] = _normalize_pairs(
                np.einsum("cab,cb->ca", potentials[line], backward[line + 1])
            )
        pairwise = forward[:-1, :, :, None] * potentials * backward[1:, :, None, :]
        return _normalize_pairs(forward * backward)[..., 1], pairwise / pairwise.sum(
            axis=(2, 3), keepdims=True
        )


def _build_chain_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices by (position in chain, chain) and a mask of the non-padding positions."""
    chain_counts = -(-np.diff(offsets) // _CHAIN_LINES)
    chain_numbers = ragged.concat_ranges(np.zeros_like(chain_counts), chain_counts)
    chain_starts = np.repeat(offsets[:-1], chain_counts) + _CHAIN_LINES * chain_numbers
    line_indices = chain_starts + np.arange(_CHAIN_LINES)[:, None]
    mask = line_indices < np.repeat(offsets[1:], chain_counts)
    return line_indices * mask, mask


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
