"""Predict the bits of a byte with logistic context mixing (Mahoney, 2005).

An n-gram packs the target byte into its lowest eight bits and the preceding bytes into the higher
bits. Zeros and ones are counted separately for each context length and bit prefix of the target
byte. Their log-odds are summed with weights selected by a gate, and an adaptive probability map
(APM) refines the sum. All functions are vectorised over arrays of n-grams.
"""

from __future__ import annotations

import numpy as np

from cellcohort.llm.text import prefix_sums

BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.uint64)
# An odd multiplier near 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PRIOR_COUNT = 0.3
# Count thresholds used to bucket each of the longest contexts when selecting a gate.
EVIDENCE_LEVELS = (1, 4, 32, 512)
GATING_CONTEXTS = 3
MAX_LOGIT = 12
LEARNING_RATE = 0.06
GRAMS_PER_UPDATE = 256
GRAMS_PER_STEP = 1024


def hash_to_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash values to indices in a table of ``2 ** n_bits`` entries."""
    return ((values * HASH_MULTIPLIER) >> np.uint64(64 - n_bits)).astype(np.intp)


class ContextCounts:
    """Occurrence counts for each (context, next byte) pair.

    From high to low bits, a key holds a sentinel 1 marking the context length, the context bytes
    and the target byte. Keys never collide across contexts, and bytes with a common bit prefix are
    contiguous in key order.
    """

    def __init__(self, keys: np.ndarray, occurrences: np.ndarray) -> None:
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._before = prefix_sums(occurrences[sort_order])

    def locate(self, ngrams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a table of per-bit zero/one counts and each n-gram's slot per context length."""
        sentinels = 256 ** np.arange(1, order + 2, dtype=np.uint64)[:, None]
        keys, slots = np.unique(
            ngrams & (sentinels - 1) | sentinels, return_inverse=True
        )
        table = np.empty((len(keys), 8, 2), np.float32)
        low = self._below(keys >> 8 << 8)
        high = self._below((keys | 255) + 1)
        for bit_index, shift in enumerate(BIT_SHIFTS):
            middle = self._below((keys >> shift | 1) << shift)
            table[:, bit_index, 0], table[:, bit_index, 1] = middle - low, high - middle
            is_one = keys >> shift & 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return table, slots.reshape(order + 1, -1)

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self._keys, keys)]


class Mixer:
    """Gated logistic mixer with an APM. ``counts`` must cover the contexts that are looked up."""

    def __init__(
        self, counts: ContextCounts, order: int, parameters: np.ndarray | None = None
    ) -> None:
        self._counts, self._order = counts, order
        n_gates = (len(EVIDENCE_LEVELS) + 1) ** GATING_CONTEXTS
        n_weights = n_gates * (order + 1)
        n_knots = 256 * (2 * MAX_LOGIT + 2)
        if parameters is None:
            parameters = np.repeat([1.5 / (order + 1), 0], [n_weights, n_knots])
        self.parameters = np.array(parameters, np.float32)
        self._weights = self.parameters[:n_weights].reshape(order + 1, n_gates)
        self._knots = self.parameters[n_weights:]
        self._squared_gradients = np.full(len(parameters), 1.0)

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost in bits of each n-gram's last byte."""
        table, slots = self._counts.locate(ngrams, self._order)
        costs = np.empty(len(ngrams))
        for start in range(0, len(ngrams), GRAMS_PER_STEP):
            batch = slice(start, start + GRAMS_PER_STEP)
            counts = table.take(slots[:, batch], axis=0)
            inputs, gates, bit_contexts, bits = self._evidence(
                ngrams[batch], counts, leave_out=False
            )
            refined = self._refine(self._mix(inputs, gates), bit_contexts)[0]
            nats = np.log1p(np.exp(np.where(bits, -refined, refined)))
            costs[batch] = nats.reshape(-1, 8).sum(axis=1) / np.log(2)
        return costs

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Train for one epoch on shuffled mini-batches of n-grams, weighted by occurrence count.

        Frequent n-grams are repeated, with their weight split evenly across the repeats.
        """
        table, slots = self._counts.locate(ngrams, self._order)
        sample_weights = occurrences / occurrences.mean()
        repeats = np.ceil(sample_weights).astype(np.int64)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(ngrams)), repeats)
        )
        for start in range(0, len(shuffled_indices), GRAMS_PER_UPDATE):
            batch = shuffled_indices[start : start + GRAMS_PER_UPDATE]
            counts = table.take(slots[:, batch], axis=0)
            self._update(
                ngrams[batch],
                counts,
                np.repeat(sample_weights[batch] / repeats[batch], 8),
            )

    def _update(
        self, ngrams: np.ndarray, counts: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Apply one Adagrad step to the mixer weights and the APM, each on its own log loss."""
        inputs, gates, bit_contexts, bits = self._evidence(
            ngrams, counts, leave_out=True
        )
        mixed = self._mix(inputs, gates)
        refined, knots, upper_weight = self._refine(mixed, bit_contexts)
        mixer_error, apm_error = (
            sample_weights * (bits - _sigmoid(x)) for x in (mixed, refined)
        )
        n_gates = self._weights.shape[1]
        n_knots = len(self._knots)
        gradient = np.concatenate(
            [
                *(np.bincount(gates, mixer_error * row, n_gates) for row in inputs),
                np.bincount(knots, apm_error * (1 - upper_weight), n_knots)
                + np.bincount(knots + 1, apm_error * upper_weight, n_knots),
            ]
        )
        self._squared_gradients += gradient**2
        self.parameters += LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _evidence(
        self, ngrams: np.ndarray, counts: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the per-context log-odds, gate index, preceding bits and value of each bit.

        Training sets ``leave_out`` to exclude the target bit from the counts (leave-one-out);
        otherwise a context seen only once would appear to be a perfect predictor.
        """
        prefixes = (
            (((ngrams & 255) | 256)[:, None] >> BIT_SHIFTS).ravel().astype(np.intp)
        )
        bit_contexts, bits = prefixes >> 1, prefixes & 1
        zeros, ones = np.moveaxis(counts.reshape(len(counts), -1, 2), 2, 0)
        if leave_out:
            zeros = zeros - (bits == 0)
            ones = ones - (bits == 1)
        inputs = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        gates = np.zeros(len(bits), np.uint8)
        for context_totals in (zeros + ones)[-GATING_CONTEXTS:]:
            gates *= len(EVIDENCE_LEVELS) + 1
            for threshold in EVIDENCE_LEVELS:
                gates += context_totals >= threshold
        return inputs, gates.astype(np.intp), bit_contexts, bits

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return (
            (self._weights.take(gates, axis=1) * inputs)
            .sum(axis=0)
            .clip(-MAX_LOGIT, MAX_LOGIT)
        )

    def _refine(
        self, mixed: np.ndarray, bit_contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Add each bit context's APM correction, interpolated between the two nearest knots."""
        upper_weight, lower_knot = np.modf(mixed + MAX_LOGIT)
        knots = bit_contexts * (2 * MAX_LOGIT + 2) + lower_knot.astype(np.intp)
        correction = (
            self._knots[knots] * (1 - upper_weight)
            + self._knots[knots + 1] * upper_weight
        )
        return mixed + correction, knots, upper_weight


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
