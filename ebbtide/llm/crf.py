"""A linear-chain conditional random field for BIO tagging (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from ebbtide.llm.training import minimise_lbfgs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# A feature with this many occurrences gets twice the L2 penalty of a frequent feature.
RARE_FEATURE_THRESHOLD = 20


@dataclass(frozen=True)
class Crf:
    """A CRF model with per-tag feature `weights` and tag-to-tag `transitions` scores.

    Tokens are passed as an array of feature ids with one row per feature template. Sequences are implicitly
    padded with `OUTSIDE` at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each token for each tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated sequences, where `is_first` marks the start of each.

        A token must be `OUTSIDE` if that tag's emission margin exceeds what any two transitions could offset. Such
        tokens split the text into short segments that Viterbi decodes independently, matching a full decode.
        """
        scores = self.emissions(features)
        two_step_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        max_entity_score = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidates = np.flatnonzero(max_entity_score >= scores[:, OUTSIDE])
        starts = np.flatnonzero(
            is_first[candidates] | (np.diff(candidates, prepend=-2) > 1)
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[candidates] = self._viterbi(
            scores[candidates], starts, np.diff(starts, append=len(candidates))
        )
        return tags

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding one position at a time, vectorized across all segments."""
        best_scores = scores + self.transitions[OUTSIDE]
        backpointers = np.zeros(scores.shape, int)
        steps, positions, remaining = [], starts, lengths
        while (remaining > 1).any():
            positions = positions[remaining > 1] + 1
            remaining = remaining[remaining > 1] - 1
            path_scores = best_scores[positions - 1, :, None] + self.transitions
            best_scores[positions], backpointers[positions] = path_scores.max(
                axis=1
            ) + scores[positions], path_scores.argmax(axis=1)
            steps.append(positions)
        tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for positions in reversed(steps):
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags

    def gradients(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of the sequences in `tags` and its weight and transition gradients."""
        scores = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        scores -= scores.max(axis=2, keepdims=True)
        potentials, (n_sequences, length) = np.exp(scores), tags.shape
        forward, backward = np.zeros((2, length + 2, n_sequences, len(TAGS)))
        forward[0, :, OUTSIDE] = backward[-1, :, OUTSIDE] = 1
        log_partition = 0.0
        # Forward and backward messages both include the potential at their own position and are normalized to sum to 1.
        for fwd_pos, bwd_pos in zip(range(1, length + 1), range(length, 0, -1)):
            forward[fwd_pos] = (
                forward[fwd_pos - 1] @ exp_transitions * potentials[:, fwd_pos - 1]
            )
            backward[bwd_pos] = (
                backward[bwd_pos + 1] @ exp_transitions.T * potentials[:, bwd_pos - 1]
            )
            log_partition += np.log(forward[fwd_pos].sum(axis=1)).sum()
            forward[fwd_pos] /= forward[fwd_pos].sum(axis=1, keepdims=True)
            backward[bwd_pos] /= backward[bwd_pos].sum(axis=1, keepdims=True)
        log_partition += np.log(forward[length] @ exp_transitions[:, OUTSIDE]).sum()
        beliefs = forward[:-1] @ exp_transitions * backward[1:]
        normalizers = beliefs.sum(axis=2, keepdims=True)
        expected_counts = exp_transitions * np.tensordot(
            forward[:-1], backward[1:] / normalizers, axes=((0, 1), (0, 1))
        )
        padded_tags = np.pad(tags, ((0, 0), (1, 1)))
        one_hot_tags = np.eye(len(TAGS))[tags]
        observed_counts = np.bincount(
            (len(TAGS) * padded_tags[:, :-1] + padded_tags[:, 1:]).ravel(),
            minlength=exp_transitions.size,
        )
        errors = (beliefs / normalizers)[:-1].swapaxes(0, 1) - one_hot_tags
        errors_by_tag = (
            np.tile(errors[..., tag].ravel(), len(features)) for tag in TAGS
        )
        weight_grad = np.column_stack(
            [
                np.bincount(features.ravel(), error, len(self.weights))
                for error in errors_by_tag
            ]
        )
        loss = (
            log_partition
            - (scores * one_hot_tags).sum()
            - observed_counts @ self.transitions.ravel()
        )
        return (
            loss,
            weight_grad,
            expected_counts - observed_counts.reshape(exp_transitions.shape),
        )


def fit_crf(
    features: np.ndarray, tags: np.ndarray, n_features: int, ridge: float = 0.2
) -> Crf:
    """Fit a CRF to equal-length tagged sequences by maximum likelihood, with an L2 penalty of `ridge / 2 * ||w||^2`.

    Rare features are penalized more heavily because they would otherwise overfit their few examples.
    """
    feature_ids, dense_ids, feature_counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    penalties = (
        ridge
        * np.append(1 + RARE_FEATURE_THRESHOLD / feature_counts, np.ones(len(TAGS)))[
            :, None
        ]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, *gradients = Crf(*np.split(params, [len(feature_ids)])).gradients(
            dense_ids, tags
        )
        return (
            loss + (penalties * params**2).sum() / 2,
            np.vstack(gradients) + penalties * params,
        )

    fitted_weights, transitions = np.split(
        minimise_lbfgs(objective, np.zeros((len(feature_ids) + len(TAGS), len(TAGS)))),
        [len(feature_ids)],
    )
    weights = np.zeros((n_features, len(TAGS)), np.float32)
    weights[feature_ids] = fitted_weights
    return Crf(weights, transitions)
