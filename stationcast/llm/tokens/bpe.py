"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the BPE encoding of a word if and only if every token and every adjacent pair of tokens is the
encoding of its own bytes (Berglund and van der Merwe, 2023). The encoder therefore proposes tokens by greedy longest
match, verifies each adjacent pair, and runs the full merge algorithm only on words that fail verification.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationcast.errors import ConfigurationError
from stationcast.llm.common.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Longer words are merged individually with a heap, because vectorized lockstep merging is quadratic in word length.
_LOCKSTEP_SYMBOLS = 256

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class MergeTable:
    """BPE merge rules in rank order, given as rows of (left token, right token, merged token).

    Methods take words as two flat arrays: `symbols` holds the single-byte tokens, and `word_ids` holds the index of
    the word each symbol belongs to.
    """

    def __init__(self, merges: np.ndarray, size: int) -> None:
        self._size, self._merged = size, merges[:, 2]
        self._pairs = pd.Index(merges[:, 0] * size + merges[:, 1])
        self._parts = np.zeros((size, 2), np.int64)
        self._parts[self._merged] = merges[:, :2]
        self._born = np.full(size, -1)
        self._born[self._merged] = np.arange(len(merges))
        ranks = np.arange(len(merges))
        if (self._born[self._merged] != ranks).any() or (
            self._born[merges[:, :2]].T >= ranks
        ).any():
            raise ConfigurationError(
                "Each token must come from one merge, ranked after those of its parts."
            )
        self._build_trie(merges)

    def encode(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of all words in order, and the word index of each token."""
        tokens, token_word_ids = self.propose(symbols, word_ids)
        pair_starts = np.flatnonzero(token_word_ids[1:] == token_word_ids[:-1])
        invalid_pairs = pair_starts[
            ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
        ]
        word_failed = np.zeros(len(symbols), bool)
        word_failed[token_word_ids[invalid_pairs]] = True
        accepted = ~word_failed[token_word_ids]
        needs_merge = word_failed[word_ids]
        merged, merged_word_ids = self.merge(
            symbols[needs_merge], word_ids[needs_merge]
        )
        return _concat_in_word_order(
            [tokens[accepted], merged], [token_word_ids[accepted], merged_word_ids]
        )

    def propose(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match from left to right."""
        offsets = run_offsets(word_ids)
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        start = np.arange(len(symbols))
        node = symbols
        depth = 1
        while len(start):
            in_bounds = start + depth < word_end[start]
            start = start[in_bounds]
            edge = self._edges.get_indexer(
                node[in_bounds] * self._size + symbols[start + depth]
            )
            start = start[edge >= 0]
            edge = edge[edge >= 0]
            depth = depth + 1
            node = edge + self._size
            token = self._token_after[edge]
            longest_match[start[token >= 0]], match_end[start[token >= 0]] = (
                token[token >= 0],
                start[token >= 0] + depth,
            )
        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_end[start][match_end[start] < word_end[start]]
        return longest_match[is_token_start], word_ids[is_token_start]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below `rank_limit` crosses the `left`/`right` boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the two subtokens at the
        boundary must not have a merge rule that would have been applied earlier. Ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return is_compatible

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE: in each word, merge the leftmost lowest-ranked pair until no merge rule applies."""
        offsets = run_offsets(word_ids)
        is_long = np.diff(offsets) > _LOCKSTEP_SYMBOLS
        token_chunks = [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in np.flatnonzero(is_long)
        ]
        word_id_chunks = [
            np.full(len(chunk), word_id)
            for chunk, word_id in zip(token_chunks, word_ids[offsets[:-1][is_long]])
        ]
        active = np.repeat(~is_long, np.diff(offsets))
        while active.any():
            symbols, word_ids = symbols[active], word_ids[active]
            offsets = run_offsets(word_ids)
            ranks = self._ranks(symbols, np.roll(symbols, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_rank, merge_pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            active = np.repeat(min_rank < _NO_MERGE_RANK, np.diff(offsets))
            token_chunks.append(symbols[~active])
            word_id_chunks.append(word_ids[~active])
            symbols[merge_pos[min_rank < _NO_MERGE_RANK]] = self._merged[
                min_rank[min_rank < _NO_MERGE_RANK]
            ]
            active[merge_pos[min_rank < _NO_MERGE_RANK] + 1] = False
        return _concat_in_word_order(
            [symbols[:0], *token_chunks], [word_ids[:0], *word_id_chunks]
        )

    def _merge_long(self, tokens: list[int]) -> np.ndarray:
        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] >= len(tokens) or tokens[pos] < 0:
                return None
            key = tokens[pos] * self._size + tokens[next_pos[pos]]
            return self._pairs.get_loc(key) if key in self._pairs else None

        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return np.array([token for token in tokens if token >= 0])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _build_trie(self, merges: np.ndarray) -> None:
        """Build a trie of the tokens BPE can produce. A symbol is its own node, and edge i leads to node `size + i`."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._born < 0).tolist()
        }
        edges: dict[int, int] = {}
        edge_to_token: dict[int, int] = {}
        for left, right, token in merges[
            self.compatible(merges[:, 0], merges[:, 1], np.arange(len(merges)))
        ].tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = self._size + edges.setdefault(
                        node * self._size + symbol, len(edges)
                    )
                edge_to_token[node - self._size] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_after = np.array(
            [edge_to_token.get(edge, -1) for edge in range(len(edges))], np.int64
        )


class SpeculativeEncoder:
    """Encodes strings by a byte-level BPE definition, whose own rules normalize them and split them into words."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.check(model)
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ConfigurationError(
                "Added tokens that depend on their surroundings are not supported."
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), max(vocabulary.values()) + 1
        )
        self._symbols = np.zeros((2, max(map(ord, CHAR_TO_BYTE)) + 1), np.int64)
        for char in CHAR_TO_BYTE:
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    @staticmethod
    def check(model: dict) -> None:
        """Raise `ConfigurationError` if this encoder cannot match the tokenizers library's output for `model`."""
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = (
            model.get("type") == "BPE" and CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        )
        if not is_byte_level or any(map(model.get, unsupported)):
            raise ConfigurationError(
                f"The tokenizer must be a byte-level BPE without {', '.join(unsupported)}."
            )

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        # Dictionary-encode the words. Added tokens get the first codes, keyed by id so they cannot collide with words.
        dictionary: dict[int | str, int] = {
            token: code for code, token in enumerate(self._added.values())
        }
        codes, offsets = [], [0]
        for string in strings.to_pylist():
            for index, part in enumerate(self._around_added(string)):
                if index % 2:
                    codes.append(dictionary[self._added[part]])
                elif part:
                    codes += [
                        dictionary.setdefault(word, len(dictionary))
                        for word, _ in self._split(self._normalize(part))
                    ]
            offsets.append(len(codes))
        added_ids = pa.array(
            [[token] for token in self._added.values()], pa.list_(pa.int32())
        )
        ids_by_code = pa.concat_arrays(
            [added_ids, self.encode_pieces(list(dictionary)[len(added_ids) :])]
        )
        ids, word_offsets = flatten_lists(ids_by_code.take(np.array(codes, np.int64)))
        return to_list_array(ids, word_offsets[offsets])

    def symbols_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Convert words in the byte-level alphabet to a flat array of symbols and the word index of each symbol."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self._symbols[0][code_points]
        symbols[offsets[1:] - 1] = self._symbols[1][code_points[offsets[1:] - 1]]
        return symbols, offsets_to_row_indices(offsets)

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Encode words that are already normalized, pre-tokenized and mapped to the byte-level alphabet."""
        tokens, word_ids = self.merges.encode(*self.symbols_of(pieces))
        return to_list_array(tokens.astype(np.int32), run_offsets(word_ids))


class Decoder:
    """Decodes lists of token ids. Concatenates token bytes if the decoder is byte-level, else joins tokens with spaces."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._to_bytes = config["decoder"] is not None
        if self._to_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ConfigurationError(
                f"A {config['decoder']['type']} decoder is not supported."
            )
        id_to_bytes = {
            token_id: (
                bytes(map(CHAR_TO_BYTE.get, text)) if self._to_bytes else text.encode()
            )
            for text, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self._spellings = pa.array(
            [*map(id_to_bytes.get, range(max(id_to_bytes) + 1)), None], pa.binary()
        )
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = np.clip(ids.fill_null(-1).to_numpy(), -1, len(self._known) - 1)
        in_vocab = self._known[ids]
        tokens = to_list_array(
            self._spellings.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        if not self._to_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )


def _concat_in_word_order(
    token_chunks: list[np.ndarray], word_id_chunks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = np.concatenate(word_id_chunks)
    order = np.argsort(word_ids, kind="stable")
    return np.concatenate(token_chunks)[order], word_ids[order]
