"""Fast path for common words that bypasses the normalizer and pre-tokenizer, which cost as much as BPE merging.

A plain word is a run of Latin-1 letters, optionally followed by punctuation. These words are lowercased and split in
bulk with Arrow. Other words fall back to the regular encoder, as do all words if the tokenizer normalizes or splits
plain words differently.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationcast.llm.common.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from stationcast.llm.tokens.bpe import CHAR_TO_BYTE

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"

# Lookup table from each byte to the code point that represents it in a byte-level vocabulary.
_BYTE_TO_CODE_POINT = np.array(
    [ord(char) for char in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)], "<u2"
)

# Maps an array of strings to one list of token ids per string.
Encoder = Callable[[pa.Array], pa.ListArray]


def with_fast_path(
    tokenizer: Tokenizer,
    encode_words: Encoder,
    encode_pieces: Callable[[list[str]], pa.ListArray],
) -> Encoder:
    """Return an encoder equivalent to `encode_words` that uses the fast path where the tokenizer supports it.

    `encode_pieces` only applies BPE merges, to pieces that are already in the byte-level alphabet.
    """

    def encode(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^{_LETTER}+[{_MARKS}]*$").to_numpy(
            zero_copy_only=False
        )
        pieces, piece_offsets = _split(words.filter(is_plain))
        ids, offsets = flatten_lists(encode_pieces(pieces))
        combined = pa.concat_arrays(
            [
                to_list_array(ids, offsets[piece_offsets]),
                encode_words(words.filter(~is_plain)),
            ]
        )
        return combined.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    return encode if supports_fast_path(tokenizer) else encode_words


def supports_fast_path(tokenizer: Tokenizer) -> bool:
    """Check that the fast path matches the tokenizer on every letter and punctuation mark.

    Also requires that no added token could occur inside a plain word.
    """
    letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
    test_words = [
        *letters,
        *(letter + mark for letter in letters for mark in _MARKS),
        "".join(letters) + _MARKS,
    ]
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    expected_pieces = [
        piece
        for word in test_words
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(word))
    ]
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return expected_pieces == _split(pa.array(test_words))[0] and not any(
        set(content) <= {*letters, *_MARKS} for content in added_tokens
    )


def _split(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Lowercase plain words and split off trailing punctuation. Return the byte-level pieces and per-word offsets."""
    lowercased = pc.utf8_lower(words)
    data, offsets = flatten_bytes(lowercased)
    letter_ends = (
        offsets[:-1] + pc.binary_length(pc.ascii_rtrim(lowercased, _MARKS)).to_numpy()
    )
    has_punctuation = letter_ends < offsets[1:]
    space_delimited = np.insert(
        _BYTE_TO_CODE_POINT[data],
        np.append(letter_ends, offsets[1:][has_punctuation]),
        ord(" "),
    )
    return space_delimited.tobytes().decode("utf-16-le").split(), lengths_to_offsets(
        1 + has_punctuation
    )
