"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) emits the symbol under a pointer at
every step, and advances the pointer on a random bit that depends on the step and the symbol. The
random walks over two similar strings diverge at an edit and tend to realign, so a small edit
distance becomes a small Hamming distance. Sampling a few coordinates of the embedding then gives
the standard LSH for Hamming distance (as in Zhang and Zhang, "EmbedJoin", 2017).
"""

import math
from typing import NamedTuple

import numpy as np

_SAMPLED_COORDINATES = 3
_REPETITIONS_PER_BATCH = 16
# Expected number of false negatives in the calibration trials at exactly the target recall.
_EXPECTED_MISSES = 4


class Hashes(NamedTuple):
    """Independent repetitions of CGK embedding and coordinate sampling for fixed-length strings.

    Both arrays have shape (steps, repetitions). Symbols are 64-bit hashes; zero is padding and
    never advances the pointer.

    Attributes:
        moves: Odd multipliers. The top bit of the product with a symbol advances the pointer.
        weights: Odd multipliers at the sampled steps, and zero elsewhere.
    """

    moves: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: int, rng: np.random.Generator) -> "Hashes":
        """Sample random walks that are, on average, just long enough to traverse the string."""
        moves, weights = _random_symbols(rng, (2, 2 * length, repetitions))
        sample_mask = rng.random(moves.shape).argsort(axis=0) < _SAMPLED_COORDINATES
        return cls(moves, weights * sample_mask)

    @classmethod
    def for_recall(cls, length: int, edits: int, recall: float, seed: int) -> "Hashes":
        """Add repetitions until the target recall is met on edited copies of random strings.

        Calibration is empirical because the theoretical distortion bound is too loose to be useful.
        """
        rng = np.random.default_rng([seed, length])
        n_trials = math.ceil(_EXPECTED_MISSES / (1 - recall))
        originals = _random_symbols(rng, (n_trials, length))
        edited = _sample_edited_windows(originals, edits, rng)
        batches = []
        while len(originals) > _EXPECTED_MISSES // 2:
            batches.append(cls.draw(length, _REPETITIONS_PER_BATCH, rng))
            keys = batches[-1].keys(originals)
            missed = ~((keys == batches[-1].keys(edited)) & (keys != 0)).any(axis=1)
            originals = originals[missed]
            edited = edited[missed]
        return cls(*map(np.hstack, zip(*batches)))

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return a hash key per string and repetition, or zero if only padding was sampled."""
        padded = np.pad(strings, ((0, 0), (0, 1)))
        keys = np.zeros((len(strings), self.moves.shape[1]), np.uint64)
        pointers = (
            keys.view(np.int64) + np.arange(0, padded.size, padded.shape[1])[:, None]
        )
        for moves, weights in zip(self.moves, self.weights):
            symbols = padded.take(pointers)
            keys += symbols * weights
            pointers += (symbols * moves >> 63).view(np.int64)
        return keys


def _random_symbols(rng: np.random.Generator, shape: tuple) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1


def _sample_edited_windows(
    strings: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions and deletions, keeping the original string length."""
    count, length = strings.shape
    text = np.hstack([strings, _random_symbols(rng, (count, edits))])
    columns = np.arange(length + edits)
    for _ in range(edits):
        pos = rng.integers(length, size=(count, 1))
        shift = rng.integers(-1, 2, (count, 1))
        source_idx = np.clip(columns + shift * (columns >= pos), 0, columns[-1])
        text = np.take_along_axis(text, source_idx, axis=1)
        text = np.where(
            (columns == pos) & (shift < 1), _random_symbols(rng, (count, 1)), text
        )
    return text[:, :length]


def find_closest_passage(item: list[bytes], text: list[bytes]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the passage in ``text`` closest to ``item``.

    Ties are broken by earliest start, then earliest end.
    """
    vocab = {word: word_id for word_id, word in enumerate(item)}
    encoded_text = np.array([vocab.get(word, -1) for word in text])
    # Each DP cell packs edits * width + start, so one minimum orders by distance, then start.
    width = len(text) + 1
    row = np.arange(width)
    gap_costs = width * np.arange(width)
    for word in item:
        diagonal = row[:-1] + width * (encoded_text != vocab[word])
        row += width
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - gap_costs) + gap_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), width), end
