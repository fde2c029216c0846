"""NumPy implementation of a bidirectional LSTM with a linear-chain CRF layer (Lample et al., 2016).

The batch is the last array axis, and the direction is the first axis of every recurrent array, so that one time step
over many sequences takes only a few operations on contiguous memory.
"""

from collections.abc import Iterable

import numpy as np

_FORBIDDEN_SCORE = -1e4


class BiLstmCrf:
    """BiLSTM-CRF sequence tagger. Tag 0 marks a symbol outside any span.

    ``symbol_classes`` maps each symbol to a class that provides its base embedding, so symbols unseen in training
    fall back to their class. ``allowed_transitions[a, b]`` indicates whether tag ``b`` may follow tag ``a``.
    """

    def __init__(
        self,
        symbol_classes: np.ndarray,
        allowed_transitions: np.ndarray,
        hidden: int = 12,
        width: int = 7,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        num_tags = len(allowed_transitions)
        self._classes = symbol_classes
        self._allowed = allowed_transitions
        self._hidden = hidden
        # Rows: input, forget and output gates, then the cell candidate. Columns: hidden state, embedding and bias.
        gates = rng.normal(0, 0.15, (2, 4 * hidden, hidden + width + 1))
        gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
        weights = {
            "classes": rng.normal(0, 1, (width, symbol_classes.max() + 1)),
            "symbols": np.zeros((width, len(symbol_classes))),
            "gates": gates,
            "output": rng.normal(0, 0.2, (2, num_tags, hidden)),
            "bias": np.zeros((num_tags, 1)),
            "transitions": np.zeros((num_tags, num_tags)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tags for ``symbols`` of shape (time, batch), using Viterbi decoding."""
        path_scores = self._emissions(symbols)
        transitions = self._transitions()
        may_have_span = np.zeros(symbols.shape[1], bool)
        for step in range(1, len(path_scores)):
            incoming_scores = (
                path_scores[step - 1][:, None] + transitions[:, :, None]
            ).max(axis=0)
            may_have_span |= (
                incoming_scores[0] > path_scores[step - 1, 0] + transitions[0, 0]
            )
            path_scores[step] += incoming_scores
        # Backtrack only sequences that may contain a span; the best path of the rest is tag 0 throughout.
        backtrack_indices = np.flatnonzero(
            may_have_span | (path_scores[-1].argmax(axis=0) > 0)
        )
        tags = np.zeros(symbols.shape, np.int8)
        path_scores = path_scores[:, :, backtrack_indices]
        outgoing_scores = 0
        for step in reversed(range(len(path_scores))):
            tags[step, backtrack_indices] = best_tags = (
                path_scores[step] + outgoing_scores
            ).argmax(axis=0)
            outgoing_scores = transitions[:, best_tags]
        return tags

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Run ``steps`` Adam updates, one per batch of symbols and tags, decaying the learning rate to zero at the end."""
        first_moment, second_moment = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            clip_factor = min(1.0, 5 * symbols.shape[1] / max(grad_norm, 1e-9))
            step_size = (
                learning_rate
                * min(1.0, 2 * (1 - step / (steps + 1)))
                * np.sqrt(1 - 0.98**step)
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moment[name] += 0.1 * (
                    clip_factor * gradient - first_moment[name]
                )
                second_moment[name] += 0.02 * (
                    np.square(clip_factor * gradient) - second_moment[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-3)
                )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the negative log-likelihood of ``tags`` and its gradients, using backpropagation through time."""
        weights = self.weights
        hidden = self._hidden
        cache = []
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            self._emissions(symbols, cache), self._transitions(), tags
        )
        d_scores = d_scores.astype(weights["gates"].dtype)
        gradients = {name: np.zeros_like(weights[name]) for name in ("gates", "output")}
        d_embedded = np.zeros((len(weights["symbols"]), *symbols.shape), d_scores.dtype)
        d_state = d_cell = 0
        for step, (inputs, gates, prev_cell, tanh_cell, state) in reversed(
            list(enumerate(cache))
        ):
            input_gate, forget_gate, output_gate, candidate = (
                gates[:, i * hidden : (i + 1) * hidden] for i in range(4)
            )
            d_step_scores = d_scores[[step, -1 - step]]
            gradients["output"] += d_step_scores @ state.swapaxes(1, 2)
            d_state = d_state + weights["output"].swapaxes(1, 2) @ d_step_scores
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cell * tanh_cell)
            d_gates = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_state * tanh_cell,
                    d_cell * input_gate,
                ],
                1,
            )
            d_gates[:, :-hidden] *= 2 * gates[:, :-hidden] * (1 - gates[:, :-hidden])
            d_gates[:, -hidden:] *= 1 - candidate * candidate
            gradients["gates"] += d_gates @ inputs.swapaxes(1, 2)
            d_inputs = weights["gates"].swapaxes(1, 2) @ d_gates
            d_embedded[:, step] += d_inputs[0, hidden:-1]
            d_embedded[:, -1 - step] += d_inputs[1, hidden:-1]
            d_state = d_inputs[:, :hidden]
            d_cell = d_cell * forget_gate

        d_symbols = np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), len(self._classes))
                for row in d_embedded
            ]
        )
        return loss, gradients | {
            "symbols": d_symbols,
            "classes": np.array([np.bincount(self._classes, row) for row in d_symbols]),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions * self._allowed,
        }

    def _transitions(self) -> np.ndarray:
        return np.where(self._allowed, self.weights["transitions"], _FORBIDDEN_SCORE)

    def _emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (time, tag, batch). ``cache`` collects activations for backpropagation."""
        weights, hidden, (seq_len, batch_size) = (
            self.weights,
            self._hidden,
            symbols.shape,
        )
        embeddings = np.ascontiguousarray(
            weights["symbols"] + weights["classes"][:, self._classes]
        )
        inputs = np.zeros((2, weights["gates"].shape[2], batch_size), embeddings.dtype)
        inputs[:, -1] = 1
        cell = np.zeros((2, hidden, batch_size), embeddings.dtype)
        scores = np.tile(weights["bias"], (seq_len, 1, batch_size))
        for step in range(seq_len):
            embeddings.take(
                symbols[step], axis=1, out=inputs[0, hidden:-1], mode="wrap"
            )
            embeddings.take(
                symbols[-1 - step], axis=1, out=inputs[1, hidden:-1], mode="wrap"
            )
            gates = weights["gates"] @ inputs
            # sigmoid(2x) = (tanh(x) + 1) / 2, so one tanh call covers all three gates and the candidate.
            np.tanh(gates, out=gates)
            gates[:, :-hidden] += 1
            gates[:, :-hidden] *= 0.5
            input_gate, forget_gate, output_gate, candidate = (
                gates[:, i * hidden : (i + 1) * hidden] for i in range(4)
            )
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            state = output_gate * tanh_cell
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, tanh_cell, state))
            inputs[:, :hidden] = state
            forward, backward = weights["output"] @ state
            scores[step] += forward
            scores[-1 - step] += backward
        return scores


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients for scores and transitions, using the scaled forward-backward algorithm."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unscaled_forward = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled_forward.sum(axis=0)
        forward[step] = unscaled_forward / scales[step]
    exp_scores /= scales
    for step in reversed(range(1, len(exp_scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = tags[:, None] == np.arange(len(exp_transitions))[:, None]
    observed_counts = np.bincount(
        (tags[:-1].astype(np.intp) * len(exp_transitions) + tags[1:]).ravel(),
        minlength=exp_transitions.size,
    )
    observed_counts = observed_counts.reshape(exp_transitions.shape)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - scores[one_hot_tags].sum()
        - (observed_counts * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
