"""The log-bilinear model of Mnih and Hinton, trained by noise-contrastive estimation (NCE).

The context symbols are embedded and linearly projected to a predicted vector. A symbol's score is
the sum of its log prior, its bias, and the dot product of that vector with its output embedding.
"""

import numpy as np

from rowferry.batches import register_pickle_by_value
from rowferry.llm.boosting import sigmoid

_TOKENS_PER_NOISE_SAMPLE = 64
_CONTEXT_BATCH_SIZE = 256


class LogBilinear:
    """A log-bilinear model whose parameters are all views of the flat ``weights`` array.

    ``squares`` accumulates squared gradients for AdaGrad. `start`, one past the last symbol id,
    pads contexts at the beginning of a text.
    """

    def __init__(self, prior: np.ndarray, context: int, dimensions: int, seed: int = 0):
        self.prior = prior
        self.context = context
        self.start = len(prior)
        self._shapes = [
            (len(prior) + 1, dimensions),
            (context * dimensions, dimensions),
            (len(prior), dimensions),
            (len(prior), 1),
        ]
        rng = np.random.default_rng(seed)
        # Output embeddings and biases start at 0, so an untrained model predicts the prior.
        scales = [0.3, (context * dimensions) ** -0.5, 0, 0]
        initial_params = [
            rng.normal(0, scale, shape) for scale, shape in zip(scales, self._shapes)
        ]
        self.weights = np.concatenate(initial_params, axis=None).astype(np.float32)
        self.squares = np.ones_like(self.weights)

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Take one AdaGrad step, contrasting each target with ``n_noise`` samples from the prior."""
        n_blocks = -(-len(targets) // _TOKENS_PER_NOISE_SAMPLE)
        noise = rng.choice(len(self.prior), (n_blocks, n_noise), p=self.prior)
        gradient = self.gradient(contexts, targets, noise)
        self.squares += gradient**2
        self.weights += learning_rate * gradient / np.sqrt(self.squares)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient. Consecutive tokens share a row of ``noise``."""
        input_emb, projection, output_emb, biases = self._parameters()
        n_tokens = len(targets)
        dimensions = input_emb.shape[1]
        context_emb = input_emb.take(contexts, axis=0).reshape(n_tokens, -1)
        padded = np.zeros(
            (len(noise) * _TOKENS_PER_NOISE_SAMPLE, dimensions), input_emb.dtype
        )
        predicted = np.matmul(context_emb, projection, out=padded[:n_tokens])
        blocks = padded.reshape(len(noise), -1, dimensions)

        # The noise distribution is the prior, so the prior cancels out of the data-vs-noise odds.
        offsets = biases[:, 0] - float(np.log(noise.shape[1]))
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        target_error = sigmoid(
            -np.einsum("td,td->t", predicted, target_emb) - offsets[targets]
        )[:, None]
        noise_error = sigmoid(
            blocks @ noise_emb.swapaxes(1, 2) + offsets[noise][:, None]
        )
        noise_error.reshape(len(padded), -1)[n_tokens:] = 0

        grad_predicted = (
            target_error * target_emb
            - (noise_error @ noise_emb).reshape(-1, dimensions)[:n_tokens]
        )
        symbols = np.concatenate([targets, noise], axis=None)
        grad_output_emb = np.concatenate(
            [target_error * predicted, -noise_error.swapaxes(1, 2) @ blocks], axis=None
        )
        gradients = [
            _scatter_add_rows(
                contexts.ravel(), grad_predicted @ projection.T, input_emb.shape
            ),
            context_emb.T @ grad_predicted,
            _scatter_add_rows(symbols, grad_output_emb, output_emb.shape),
            _scatter_add_rows(
                symbols,
                np.concatenate([target_error, -noise_error.sum(axis=1)], axis=None),
                biases.shape,
            ),
        ]
        return np.concatenate(gradients, axis=None, dtype=self.weights.dtype)

    def log_lift(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each target's normalized probability to its prior."""
        input_emb, projection, output_emb, biases = self._parameters()
        sizes = (len(input_emb),) * self.context
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts.T, sizes), return_inverse=True
        )
        context_emb = input_emb[
            np.column_stack(np.unravel_index(unique_contexts, sizes))
        ]
        predicted = context_emb.reshape(len(unique_contexts), -1) @ projection
        biased_prior = (self.prior * np.exp(biases[:, 0])).astype(np.float32)
        log_normalizers = np.empty(len(unique_contexts))
        for batch_start in range(0, len(unique_contexts), _CONTEXT_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _CONTEXT_BATCH_SIZE)
            scores = predicted[batch_slice] @ output_emb.T
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalizers[batch_slice] = max_scores + np.log(
                np.exp(scores, out=scores) @ biased_prior
            )
        target_scores = np.einsum(
            "td,td->t",
            predicted.take(inverse, axis=0),
            output_emb.take(targets, axis=0),
        )
        return target_scores + biases[targets, 0] - log_normalizers[inverse]

    def _parameters(self) -> list[np.ndarray]:
        end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in self._shapes])
        flat_params = np.split(self.weights, end_offsets[:-1])
        return [param.reshape(shape) for param, shape in zip(flat_params, self._shapes)]


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the rows of ``values`` by ``row_indices`` into a flattened matrix of ``shape``."""
    flat_indices = row_indices[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(flat_indices.ravel(), values.ravel(), shape[0] * shape[1])


register_pickle_by_value(__name__)
