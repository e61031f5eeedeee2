"""BagMinHash signatures of the multisets of word shingles in texts (Ertl, KDD 2018).

Weights are discretised into unit levels, and every level of every shingle is a Poisson process of rate 1
whose points are assigned to random signature components. Each component stores the minimum arrival time over the
levels covered by the text's weights. The collision probability of two texts equals their weighted Jaccard similarity.

Levels are not simulated individually. A shingle has one process per octave of levels (1, 2, 3-4, 5-8, ...) at
the octave's combined rate, and random bits assign each point uniformly to a level in that octave. A process stops
once its time exceeds every component's minimum, so a text costs about n + m log m points instead of n * m hashes.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ledgerrisk.llm.batches import (
    RaggedArray,
    dictionary_encode_words,
    sizes_to_offsets,
    positions_within_rows,
)

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Width of a shingle hash. The remaining bits of the 64-bit sort key hold the text's index within its slice.
_SHINGLE_BITS = 48
# The initial time horizon leaves a component empty for one text in e ** margin. Those are retried with a larger one.
_HORIZON_MARGIN = 2.5


class ShingleBags(NamedTuple):
    """Distinct shingles and their frequencies for ``count`` texts, grouped by text."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count each text's shingles of ``shingle_size`` words. A shorter text with any words is one shingle."""
    vocabulary, words = dictionary_encode_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.values]
    padding = shingle_size - 1
    padded_hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= _STEP
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    sizes = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
    row_ids = np.repeat(np.arange(len(texts)), sizes)
    shingles = _mix_hashes(
        rolling_hashes[
            words.offsets[row_ids] + padding * row_ids + positions_within_rows(sizes)
        ]
    ) >> (64 - _SHINGLE_BITS)
    keys, weights = np.unique(
        row_ids.astype(np.uint64) << _SHINGLE_BITS | shingles, return_counts=True
    )
    return ShingleBags(
        len(texts),
        (keys >> _SHINGLE_BITS).astype(np.int64),
        keys & (2**_SHINGLE_BITS - 1),
        weights,
    )


def bag_elements(bags: ShingleBags) -> RaggedArray:
    """Expand each bag to a set with one element per shingle occurrence, so set overlap equals multiset overlap."""
    elements = (
        np.repeat(bags.shingles, bags.weights)
        + positions_within_rows(bags.weights).astype(np.uint64) * _STEP
    )
    return RaggedArray(elements.view(np.int64), sizes_to_offsets(bags.totals))


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Compute each text's signature: the minimum arrival time per component. An empty bag yields all infinities."""
    signatures = np.full((bags.count, num_components), np.inf)
    totals = bags.totals
    horizons = (
        num_components
        * (np.log(num_components) + _HORIZON_MARGIN)
        / np.maximum(totals, 1)
    )
    while (pending := (totals > 0) & (signatures.max(axis=1) > horizons)).any():
        mask = pending[bags.owners]
        _run_point_processes(
            bags.owners[mask],
            bags.shingles[mask],
            bags.weights[mask],
            horizons,
            signatures,
        )
        horizons = 2 * horizons
    return signatures


def _run_point_processes(
    row_ids: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
    horizons: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Update ``signatures`` in place up to each text's time horizon. Points depend only on shingle and octave."""
    num_components = signatures.shape[1]
    octave_counts = np.frexp(weights - 1)[1] + 1
    octaves = positions_within_rows(octave_counts)
    row_ids, shingles, weights = (
        np.repeat(values, octave_counts) for values in (row_ids, shingles, weights)
    )
    levels_below = (1 << octaves) >> 1
    rates = np.maximum(levels_below, 1)
    remaining_weights = weights - levels_below
    seeds = _mix_hashes(shingles | octaves.astype(np.uint64) << _SHINGLE_BITS)
    last_times = np.zeros(len(seeds))
    limits = horizons[row_ids]
    active = np.arange(len(seeds))
    num_drawn = 0
    for iteration in count():
        if not len(active):
            return
        # Draw progressively larger batches of points for processes that remain active.
        counters = np.arange(
            num_drawn + 1, num_drawn + 1 + 2 ** (iteration // 3), dtype=np.uint64
        )
        num_drawn += len(counters)
        bits = _mix_hashes(seeds[active] + counters[:, None] * _STEP)
        interarrival_times = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53)
        times = (
            last_times[active] + np.cumsum(interarrival_times, axis=0) / rates[active]
        )
        in_horizon = times <= limits[active]
        processes = np.broadcast_to(active, times.shape)[in_horizon]
        point_hashes = _mix_hashes(bits[in_horizon])
        accepted = (
            point_hashes.view(np.int64) & (rates[processes] - 1)
        ) < remaining_weights[processes]
        flat_indices = row_ids[processes] * num_components + (
            (point_hashes >> 32) * num_components >> 32
        ).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices,
            np.where(accepted, times[in_horizon], np.inf),
        )
        last_times[active] = times[-1]
        active = active[in_horizon[-1]]


def compute_band_keys(bags: ShingleBags, bands: int, band_rows: int) -> RaggedArray:
    """Compute one LSH key per band of each signature. Texts without words get no keys."""
    has_words = bags.totals > 0
    banded = (
        compute_signatures(bags, bands * band_rows)[has_words]
        .view(np.uint64)
        .reshape(-1, band_rows, bands)
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(band_rows):
        keys = _mix_hashes(keys * _STEP + banded[:, row])
    return RaggedArray(keys.view(np.int64).ravel(), sizes_to_offsets(has_words * bands))
