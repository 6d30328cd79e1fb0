"""CGK random-walk embedding of edit distance into Hamming distance (Chakraborty et al., 2016).

At each step, a walk emits the current character and advances by a random bit that depends only on
the step and that character. All texts share these bits, so two walks misaligned by an edit soon
resynchronise, and k edits produce about k**2 differing outputs.

The full output is never stored. Each sample holds the output of one step, chosen uniformly over the
walk by reservoir sampling with shared randomness, so texts of any length are comparable.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from commentlab.llm.arrays import counts_to_offsets, hash_integers

SAMPLE_BITS = 4

# Code points map to 251 symbols. A separate sentinel ends each text; walks never advance past it.
_ALPHABET_SIZE = 251
_END_SYMBOL = 255
_RANDOM_BITS_PERIOD = 4096
_STEPS_PER_CHUNK = 256
# For this many active walks or fewer, a scalar loop is faster than vectorised operations.
_VECTORIZATION_THRESHOLD = 24


class EditEmbedding:
    """Embed texts using ``walks`` independent walks with ``samples`` sampled outputs each."""

    def __init__(self, walks: int, samples: int, seed: int):
        self.walks = walks
        self.samples = samples
        self.seed = seed
        hashes = hash_integers(np.arange(_RANDOM_BITS_PERIOD * walks * 256 // 64), seed)
        random_bits = np.unpackbits(hashes.astype("<u8").view(np.uint8)).reshape(
            _RANDOM_BITS_PERIOD, walks, 256
        )
        random_bits[:, :, _END_SYMBOL] = 0
        self._coins = random_bits.reshape(_RANDOM_BITS_PERIOD, -1)
        self._draws = _generate_reservoir_updates(samples, seed)
        self._schedule: list[tuple[int, list[int]]] = []

    def embed(self, texts: Iterator[str]) -> np.ndarray:
        """Return a ``SAMPLE_BITS``-bit hash per text, walk and sample. Empty texts map to zeros."""
        encoded_texts = [_encode_symbols(text) for text in texts]
        starts = counts_to_offsets([len(encoded) for encoded in encoded_texts])[:-1]
        symbols = np.frombuffer(b"".join(encoded_texts), np.uint8)
        del encoded_texts

        walk_ids = np.arange(len(starts) * self.walks)
        positions = np.repeat(starts, self.walks)
        table_offsets = walk_ids % self.walks * 256
        reservoir = np.zeros((self.samples, len(walk_ids)), np.uint8)
        step, update_idx = 0, 0
        while True:
            active = np.flatnonzero(symbols[positions] != _END_SYMBOL)
            if not len(active):
                return reservoir.T.reshape(len(starts), self.walks, self.samples)
            walk_ids = walk_ids[active]
            positions = positions[active]
            table_offsets = table_offsets[active]
            if step == self._scheduled(update_idx)[0]:
                for sample_idx in self._scheduled(update_idx)[1]:
                    symbol_hashes = hash_integers(
                        np.arange(256), step * self.samples + sample_idx
                    )
                    reservoir[sample_idx, walk_ids] = (
                        symbol_hashes >> (64 - SAMPLE_BITS)
                    )[symbols[positions]]
                update_idx += 1
            steps = range(
                step, min(self._scheduled(update_idx)[0], step + _STEPS_PER_CHUNK)
            )
            self._advance(symbols, positions, table_offsets, steps)
            step = steps.stop

    def _scheduled(self, update_idx: int) -> tuple[int, list[int]]:
        if update_idx == len(self._schedule):
            self._schedule.append(next(self._draws))
        return self._schedule[update_idx]

    def _advance(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        table_offsets: np.ndarray,
        steps: range,
    ) -> None:
        bits_by_step = [self._coins[step % _RANDOM_BITS_PERIOD] for step in steps]
        if len(positions) > _VECTORIZATION_THRESHOLD:
            for bits in bits_by_step:
                positions += bits.take(table_offsets + symbols.take(positions))
            return
        symbol_buffer, bits_by_step = symbols.data, [bits.data for bits in bits_by_step]
        for walk_idx, (position, table_offset) in enumerate(
            zip(positions.tolist(), table_offsets.tolist())
        ):
            for bits in bits_by_step:
                position += bits[table_offset + symbol_buffer[position]]
            positions[walk_idx] = position


def _encode_symbols(text: str) -> bytes:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points % _ALPHABET_SIZE).astype(np.uint8).tobytes() + bytes(
        [_END_SYMBOL]
    )


def _generate_reservoir_updates(
    samples: int, seed: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (step, samples to replace) in order. Step t replaces each with probability 1/(t+1)."""
    heap = [(0, sample_idx) for sample_idx in range(samples)]
    while True:
        step, replaced = heap[0][0], []
        while heap[0][0] == step:
            sample_idx = heap[0][1]
            random_value = (
                int(hash_integers(np.array([step * samples + sample_idx]), ~seed)[0])
                + 1
            )
            heapq.heapreplace(heap, (((step + 1) << 64) // random_value, sample_idx))
            replaced.append(sample_idx)
        yield step, replaced
