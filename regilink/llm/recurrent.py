"""A gated recurrent unit (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbol arrays have shape (time steps, batch size). Each column is a stream of documents whose
hidden state is reset after each ``END``.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

END = 0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Symbol ``s`` belongs to class ``s // class_size``."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 48

    @property
    def symbols(self) -> int:
        """Vocabulary size for both input and output."""
        return self.classes * self.class_size


class Network:
    """GRU weights or gradients, exposed as named views into the single vector ``flat``."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None) -> None:
        param_shapes = [
            (3, shape.symbols, shape.hidden),
            (3, shape.hidden, shape.hidden),
            (shape.classes, shape.hidden + 1),
            (shape.classes, shape.class_size, shape.hidden + 1),
        ]
        ends = np.cumsum(list(map(prod, param_shapes)))
        self.shape = shape
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        # The input and recurrent weights stack the reset gate, update gate and candidate state.
        # The last column of each output weight array is the bias.
        self.inputs, self.recurrent, self.to_class, self.to_symbol = (
            part.reshape(dims)
            for part, dims in zip(np.split(self.flat, ends[:-1]), param_shapes)
        )

    def __reduce__(self) -> tuple:
        return Network, (self.shape, self.flat)

    @classmethod
    def from_counts(cls, shape: NetworkShape, counts: np.ndarray) -> "Network":
        """Initialize a network to predict the unigram distribution of the positive ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.inputs[:] = rng.normal(0, 0.1, network.inputs.shape)
        network.recurrent[:] = rng.normal(0, 0.1, network.recurrent.shape)
        # Vary the update gate bias so the hidden units start with different timescales.
        network.inputs[1] += np.linspace(-3, 1, shape.hidden)
        by_class = counts.reshape(shape.classes, shape.class_size)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / counts.sum())
        network.to_symbol[..., -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def _read(
        self, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass, returning per-step states and a cache for backpropagation."""
        input_proj = self.inputs.take(symbols, axis=1)
        states, cache = np.empty_like(input_proj[0]), []
        for step, is_boundary in enumerate(symbols == END):
            prev_state = state.copy()
            prev_state[is_boundary] = 0
            hidden_proj = prev_state @ self.recurrent
            gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2, step] + hidden_proj[:2]))
            candidate = np.tanh(input_proj[2, step] + gates[0] * hidden_proj[2])
            state = np.add(
                prev_state, gates[1] * (candidate - prev_state), out=states[step]
            )
            cache.append((prev_state, hidden_proj[2], gates, candidate))
        return states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute each target's log-probability as log P(class) + log P(symbol | class).

        If ``grads`` is given, also backpropagate the summed loss: write the output weight
        gradients to ``grads`` and return the gradients with respect to ``states``.
        """
        order = np.argsort(targets.ravel(), kind="stable")
        classes, members = np.divmod(targets.ravel()[order], self.shape.class_size)
        features = np.ones((len(order), self.shape.hidden + 1), states.dtype)
        features[:, :-1] = states.reshape(len(order), -1).take(order, axis=0)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1)).tolist()
        runs = [
            (c, slice(*run))
            for c, run in enumerate(pairwise(bounds))
            if run[0] < run[1]
        ]

        class_logits = self.to_class @ features.T
        symbol_logits = np.hstack(
            [self.to_symbol[c] @ features[run].T for c, run in runs]
        )
        col_idx = np.arange(len(order))
        log_probs = np.zeros(len(order))
        for logits, labels in ((class_logits, classes), (symbol_logits, members)):
            logits -= logits.max(axis=0)
            target_logits = logits[labels, col_idx]
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[order] += target_logits - np.log(sum_exp)
            if grads is not None:
                logits /= sum_exp
                logits[labels, col_idx] -= 1
        if grads is None:
            return log_probs.reshape(targets.shape), None

        grads.to_class[:] = class_logits @ features
        d_states = class_logits.T @ self.to_class[:, :-1]
        for c, run in runs:
            grads.to_symbol[c] = symbol_logits[:, run] @ features[run]
            d_states[run] += symbol_logits[:, run].T @ self.to_symbol[c, :, :-1]
        col_idx[order] = col_idx.copy()
        return log_probs.reshape(targets.shape), d_states.take(col_idx, axis=0).reshape(
            states.shape
        )

    def log_probabilities(
        self, symbols: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log-probability of each target in a window, and the final state."""
        states, _ = self._read(symbols, state)
        return self._predict(states, targets)[0], states[-1]

    def gradient(
        self, symbols: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient, truncated at the window start, and the final state."""
        grads = Network(self.shape, np.zeros_like(self.flat))
        states, cache = self._read(symbols, state)
        d_states = self._predict(states, targets, grads)[1]
        d_input_proj = np.empty((len(symbols), 3, *state.shape), states.dtype)
        recurrent_t = self.recurrent.swapaxes(1, 2).copy()
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            (prev_state, hidden_proj, gates, candidate), d_preact = (
                cache[step],
                d_input_proj[step],
            )
            d_state += d_states[step]
            d_candidate = d_state * gates[1]
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_preact[2])
            np.multiply(d_state, candidate - prev_state, out=d_preact[1])
            np.multiply(d_preact[2], hidden_proj, out=d_preact[0])
            d_preact[:2] *= gates * (1 - gates)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2] *= gates[0]
            grads.recurrent += prev_state.T @ d_hidden_proj
            d_state += (d_hidden_proj @ recurrent_t).sum(axis=0) - d_candidate
            d_state[symbols[step] == END] = 0

        hidden_size = self.shape.hidden
        flat_idx = (
            symbols.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for gate, d_weights in enumerate(grads.inputs):
            d_weights.ravel()[:] = np.bincount(
                flat_idx, d_input_proj[:, gate].ravel(), d_weights.size
            )
        return grads.flat / symbols.size, states[-1]


class Trainer:
    """Train a copy of a network with Adam and truncated backpropagation through time."""

    def __init__(
        self,
        network: Network,
        learning_rate: float,
        window_size: int,
        max_batch_size: int,
    ) -> None:
        self.network = Network(network.shape, network.flat.copy())
        self._learning_rate = learning_rate
        self._window = window_size
        self._lanes = max_batch_size
        self._mean, self._square = np.zeros((2, len(network.flat)), np.float32)
        self._steps = 0

    def _step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        # Keep the moment estimates of unused weights from decaying into slow subnormal floats.
        gradient += 1e-15
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.network.flat -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-6)

    def learn(self, stream: np.ndarray) -> None:
        """Train for one pass over a stream of whole documents, split into a batch of sequences.

        The hidden state carries over between windows. The last sequence is padded by wrapping
        around to the start of the stream.
        """
        batch_size = min(self._lanes, len(stream) // (128 * self._window) + 1)
        shape = batch_size, -(-len(stream) // batch_size)
        symbols, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(stream, 1), stream)
        )
        state = np.zeros((batch_size, self.network.shape.hidden), np.float32)
        for start in range(0, len(symbols), self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                symbols[window], targets[window], state
            )
            self._step(gradient, self._learning_rate * (1 - 0.9 * start / len(symbols)))
