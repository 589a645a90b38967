"""Pre-tokenization and caching, so that each distinct pre-token is encoded only once.

A pre-token is the span between two positions at which the tokenizer is guaranteed to start a new token:
almost always a word with its leading space, or a punctuation mark. Pre-tokens are keyed by a 64-bit hash,
so with a million cached entries a new pre-token has a collision probability of about 1 in 10^13.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from earlywarn.llm.workers import lengths_to_offsets, concat_ranges, to_list_array

# Entries per Python worker: 24 MB for the table and at most 48 MB for the ids.
CACHE_ENTRIES = 1_500_000

# The cache stores the token count in one byte; longer pre-tokens are not cached and must be re-encoded.
MAX_TOKENS_PER_PRETOKEN = 255

# Tokenizers return large objects, so cap the batch size to bound memory use.
STRINGS_PER_CALL = 4096


class SplitRule(NamedTuple):
    """Split before any ASCII character in ``before`` if ``after[a, b]`` is true for the two preceding bytes."""

    before: str
    after: np.ndarray


class Pretokens(NamedTuple):
    """A dictionary-encoded batch of texts: text ``i`` is ``distinct[occurrences[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    keys: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray

    def strings(self, indices: np.ndarray) -> list[str]:
        return [
            pretoken.decode(errors="replace") for pretoken in self.distinct[indices]
        ]


def build_utf8_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of ``characters`` in UTF-8."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


def cut(texts: pa.Array, rules: Sequence[SplitRule]) -> Pretokens:
    """Split non-null texts into pre-tokens without copying them. With no rules, each text is one pre-token."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    for rule in rules:
        positions = np.flatnonzero(
            np.logical_or.reduce([data[2:] == byte for byte in rule.before.encode()])
        )
        is_boundary[positions[rule.after[data[positions], data[positions + 1]]] + 2] = (
            True
        )
    # Some tokenizers treat a trailing space differently from one that precedes a word.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return _intern(segments, np.searchsorted(boundaries, offsets))


def split_words(texts: pa.Array) -> Pretokens:
    """Split texts on ASCII whitespace, dropping empty strings."""
    words = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(words.values).to_numpy() > 0
    return _intern(
        words.values.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[words.offsets.to_numpy()],
    )


def _intern(segments: pa.Array, offsets: np.ndarray) -> Pretokens:
    """Dictionary-encode the segments of consecutive texts and hash each distinct value."""
    encoded = segments.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    keys = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return Pretokens(distinct, np.maximum(keys, 1), encoded.indices.to_numpy(), offsets)


class HashTable:
    """A vectorised open-addressing hash table from non-zero 64-bit hashes to small integers."""

    def __init__(self, capacity: int, kind: type):
        num_slots = 1 << (capacity * 4 // 3).bit_length()
        self.keys = np.zeros(num_slots, np.uint64)
        self.values = np.zeros(num_slots, kind)
        self.capacity, self.size = capacity, 0

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` and the indices of the keys that were not found."""
        slots = self._slots(keys)
        return self.values[slots].astype(np.int64), np.flatnonzero(
            self.keys[slots] != keys
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert new keys, clearing the table first if they do not fit. Frequent keys are soon reinserted."""
        if self.size + len(keys) > self.capacity:
            self.clear()
        keys = keys[: self.capacity]
        values = values[: self.capacity]
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            inserted = self.keys[slots] == keys
            self.values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def clear(self) -> None:
        self.keys[:], self.size = 0, 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if the key is absent."""
        mask = len(self.keys) - 1
        slots = keys.view(np.int64) & mask
        steps = (keys >> 32).view(np.int64) | 1
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != 0) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + steps[pending]) & mask
        return slots


class TokenIdCache:
    """A per-worker cache from pre-tokens to their token ids."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        entries: int = CACHE_ENTRIES,
    ):
        self.encode = encode
        # Each value packs the pool offset of a pre-token's ids (high bits) and their count (low byte).
        self.table = HashTable(entries, np.uint32)
        self.pool = np.empty(min(8 * entries, 1 << 24), np.int32)
        self.used = 0

    def ids(self, pretokens: Pretokens) -> pa.ListArray:
        """Return the token ids of each text, encoding only the cache misses."""
        values, misses = self.table.get(pretokens.keys)
        values[misses] = 0
        cached_ids = to_list_array(
            self.pool[concat_ranges(values >> 8, values & 255)],
            lengths_to_offsets(values & 255),
        )
        chunks = np.array_split(misses, len(misses) // STRINGS_PER_CALL + 1)
        new_ids = pa.concat_arrays(
            [
                pa.array(self.encode(pretokens.strings(chunk)), cached_ids.type)
                for chunk in chunks
            ]
        )
        self._remember(pretokens.keys[misses], new_ids)

        row_indices = np.arange(len(cached_ids))
        row_indices[misses] = len(cached_ids) + np.arange(len(misses))
        ids_per_pretoken = pa.concat_arrays([cached_ids, new_ids]).take(
            row_indices[pretokens.occurrences]
        )
        return to_list_array(
            ids_per_pretoken.values,
            ids_per_pretoken.offsets.to_numpy()[pretokens.offsets],
        )

    def _remember(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        lengths = ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(lengths <= MAX_TOKENS_PER_PRETOKEN)
        cacheable = cacheable[np.cumsum(lengths[cacheable]) < len(self.pool)]
        flat_ids = ids.take(cacheable).flatten().to_numpy()
        if (
            self.used + len(flat_ids) >= len(self.pool)
            or self.table.size + len(cacheable) > self.table.capacity
        ):
            self.table.clear()
            self.used = 0
        self.table.put(
            keys[cacheable],
            (self.used + lengths_to_offsets(lengths[cacheable])[:-1]) << 8
            | lengths[cacheable],
        )
        self.pool[self.used : self.used + len(flat_ids)] = flat_ids
        self.used += len(flat_ids)
