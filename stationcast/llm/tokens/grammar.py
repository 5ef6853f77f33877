"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard of token ids, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd

from stationcast.llm.common.arrays import mix64, lengths_to_offsets, concat_ranges

# Storing a rule costs about three symbols, so a pair must occur at least this often for the rule to save space.
MIN_PAIR_FREQUENCY = 4
# Number of symbols between seek index entries, which bounds the scan needed to reach any position.
SEEK_INTERVAL = 256

# Header of each packed array: the number of values and their bit width.
_ARRAY_HEADER = struct.Struct("<QB")


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the rules that expand it into token ids.

    A symbol s below `len(alphabet)` is a terminal for the id `alphabet[s]`. Any other symbol is a nonterminal: rule
    `s - len(alphabet)` expands to its `left` symbol followed by its `right` symbol, and `lengths` gives its total
    number of ids. `marks` is the seek index: the uncompressed start position of every `SEEK_INTERVAL`th symbol.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace frequent pairs with nonterminals until none has `MIN_PAIR_FREQUENCY` non-overlapping occurrences.

        Classic Re-Pair replaces the most frequent pair and then recounts. Here, each pass replaces every occurrence
        that is more frequent than both pairs overlapping it, since classic Re-Pair would process it before them.
        An infrequent pair stays infrequent whatever its symbols are merged into, so later passes skip its positions.
        """
        sequence, alphabet = pd.factorize(ids)
        rules = [np.zeros((2, 0), np.int64)]
        lengths = np.ones(len(alphabet), np.int64)
        # Positions of the left and right symbols of each pair that is still a candidate for replacement.
        left_pos = np.arange(len(ids) - 1)
        right_pos = np.arange(1, len(ids))
        while len(left_pos) >= MIN_PAIR_FREQUENCY:
            overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
            keys = sequence[left_pos] * len(lengths) + sequence[right_pos]
            selected, rule_indices, rule_keys, is_frequent = _select_pairs(
                keys, overlaps_next
            )
            sequence[left_pos[selected]], sequence[right_pos[selected]] = (
                len(lengths) + rule_indices,
                -1,
            )
            overlapping = selected[overlaps_next[selected]]
            left_pos[overlapping + 1] = left_pos[overlapping]
            is_frequent[selected] = False
            remaining = np.flatnonzero(is_frequent)
            left_pos = left_pos[remaining]
            right_pos = right_pos[remaining]
            rules.append(np.array(np.divmod(rule_keys, len(lengths))))
            lengths = np.append(lengths, lengths[rules[-1]].sum(0))
        sequence = sequence[np.flatnonzero(sequence >= 0)]
        seek_index = lengths_to_offsets(lengths[sequence])[:-1:SEEK_INTERVAL]
        return cls(
            alphabet, *np.hstack(rules), lengths[len(alphabet) :], sequence, seek_index
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, expanding only the symbols that overlap this range."""
        ids = np.empty(stop - start, np.int32)
        n_terminals = len(self.alphabet)
        if start == stop:
            return ids
        first_block, last_block = (
            np.searchsorted(self.marks, [start, stop - 1], "right") - 1
        )
        lengths = np.append(np.ones(n_terminals, np.int64), self.lengths)
        symbols = self.sequence[
            first_block * SEEK_INTERVAL : (last_block + 1) * SEEK_INTERVAL
        ]
        positions = lengths_to_offsets(lengths[symbols])[:-1] + (
            self.marks[first_block] - start
        )
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            terminals = np.flatnonzero(in_range & (symbols < n_terminals))
            nonterminals = np.flatnonzero(in_range & (symbols >= n_terminals))
            ids[positions[terminals]] = self.alphabet[symbols[terminals]]
            rule_indices = symbols[nonterminals] - n_terminals
            positions = positions[nonterminals]
            symbols = np.concatenate(
                [self.left[rule_indices], self.right[rule_indices]]
            )
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rule_indices)]]]
            )
        return ids

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]


def _select_pairs(
    keys: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Select the pairs to replace in one pass. The most frequent pair is always selected.

    `overlaps_next` flags the pairs that share a symbol with the next pair. Returns the indices of the selected
    pairs, the new rule index for each, the keys of the new rules, and a mask of the frequent pairs.
    """
    # In a run of one symbol all pairs are equal. Skip every second pair, giving it a unique key so it is not counted.
    repeats = np.flatnonzero(overlaps_next[:-1] & (keys[1:] == keys[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    skipped = repeats[(repeats - run_starts) % 2 == 0]
    keys[skipped] = keys.max() + 1 + np.arange(len(skipped))
    ranks, ranked_keys = _rank_by_frequency(keys)
    is_frequent = ranks >= 0
    rank_increases = ranks[1:] > ranks[:-1]
    is_local_max = is_frequent.copy()
    is_local_max[1:] &= rank_increases | ~overlaps_next[:-1]
    is_local_max[:-1] &= ~(rank_increases & overlaps_next[:-1])
    selected = np.flatnonzero(is_local_max)
    meets_min_frequency = (
        np.bincount(ranks[selected], minlength=len(ranked_keys)) >= MIN_PAIR_FREQUENCY
    )
    selected = selected[meets_min_frequency[ranks[selected]]]
    is_frequent[skipped] = is_frequent[skipped - 1]
    return (
        selected,
        (np.cumsum(meets_min_frequency) - 1)[ranks[selected]],
        ranked_keys[meets_min_frequency],
        is_frequent,
    )


def _rank_by_frequency(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank the keys that occur at least `MIN_PAIR_FREQUENCY` times by ascending frequency.

    Returns the rank of each input key (-1 if it is too rare) and the distinct frequent keys in rank order.
    """
    order, sorted_keys = _sort_with_indices(keys)
    boundaries = np.flatnonzero(
        np.diff(
            sorted_keys[MIN_PAIR_FREQUENCY - 1 :]
            == sorted_keys[: 1 - MIN_PAIR_FREQUENCY],
            prepend=False,
            append=False,
        )
    )
    starts = boundaries[::2]
    counts = boundaries[1::2] - boundaries[::2] + (MIN_PAIR_FREQUENCY - 1)
    # Break ties by hash so that a long repeat, whose pairs are all equally frequent, shrinks along its whole length.
    count_order = np.argsort(
        counts << 32 | (mix64(sorted_keys[starts].view(np.uint64)) >> 33).view(np.int64)
    )
    starts = starts[count_order]
    counts = counts[count_order]
    ranks = np.full(len(keys), -1, np.int32)
    ranks[order[concat_ranges(starts, counts)]] = np.repeat(
        np.arange(len(starts), dtype=np.int32), counts
    )
    return ranks, sorted_keys[starts]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys. Avoids an argsort when a key and its index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return (order := np.argsort(keys)), keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def pack(arrays: list[np.ndarray]) -> bytes:
    """Bit-pack each integer array to the width of its largest value: low bytes as byte planes, then bit planes."""
    parts = []
    for array in arrays:
        values = array.astype("<u8")
        width = int(values.max(initial=0)).bit_length()
        planes = values.view(np.uint8).reshape(-1, 8).T
        parts += [
            _ARRAY_HEADER.pack(len(values), width),
            planes[: width // 8].tobytes(),
        ]
        parts += [
            np.packbits(planes[width // 8] & (1 << bit)).tobytes()
            for bit in range(width % 8)
        ]
    return b"".join(parts)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack`."""
    data = np.frombuffer(packed, np.uint8)
    arrays = []
    offset = 0
    while offset < len(data):
        count, width = _ARRAY_HEADER.unpack_from(packed, offset)
        offset += _ARRAY_HEADER.size
        values = np.zeros(count, "<i8")
        planes = values.view(np.uint8).reshape(-1, 8).T
        for plane in planes[: width // 8]:
            plane[:] = data[offset : offset + count]
            offset += count
        for bit in range(width % 8):
            planes[width // 8] |= (
                np.unpackbits(data[offset : offset + (count + 7) // 8], count=count)
                << bit
            )
            offset += (count + 7) // 8
        arrays.append(values)
    return arrays
