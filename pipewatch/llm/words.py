"""Word tokenization and n-gram hashing for batches of text, using flat arrays."""

import numpy as np
import pyarrow as pa
import xxhash

# ASCII whitespace: space, and tab through carriage return.
WHITESPACE = b" \t\n\v\f\r"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that appear in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


class TokenizedBatch:
    """A batch of texts split on ASCII separators, with words indexed across the whole batch.

    ``bounds`` holds each text's word offsets and ``owners`` holds each word's text index. Word
    ``i`` is ``data[starts[i]:ends[i]]``, or equivalently ``vocabulary[ids[i]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.byte_bounds = to_byte_buffer(texts)
        in_word = ~is_any_of(self.data, separators)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        encoded = from_byte_buffer(
            self.data[in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.ids)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def left_in_text(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]


def gram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a rolling hash of the n-gram starting at each word, ignoring text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(ngram_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)
