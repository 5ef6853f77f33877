"""Tokenize texts into terms: lowercased alphanumeric words and their prefix stems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.common.arrays import (
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from stationcast.llm.toxicity.index import SparseRows

# Each word also emits prefixes of these lengths, e.g. "idiot*" for "idiotic", to cover unseen word forms.
STEM_LENGTHS = (3, 5, 7)

_ASCII_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return the term frequencies of each text and the `vocabulary`, which defaults to all terms in `texts`."""
    tokens, token_offsets = flatten_lists(
        pc.ascii_split_whitespace(texts.cast(pa.string()))
    )
    tokens = tokens.dictionary_encode()
    term_token_ids, terms = _extract_terms(tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    vocab_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_token_ids = term_token_ids[vocab_ids >= 0]
    vocab_ids = vocab_ids[vocab_ids >= 0]

    terms_per_token = np.bincount(term_token_ids, minlength=len(tokens.dictionary))
    token_ids = tokens.indices.to_numpy()
    match_positions = np.flatnonzero(terms_per_token[token_ids])
    terms_per_match = terms_per_token[token_ids[match_positions]]
    text_ids = np.searchsorted(token_offsets, match_positions, "right") - 1
    matched_term_ids = vocab_ids[np.argsort(term_token_ids, kind="stable")][
        concat_ranges(
            lengths_to_offsets(terms_per_token)[token_ids[match_positions]],
            terms_per_match,
        )
    ]
    keys = np.sort(np.repeat(text_ids << 32, terms_per_match) | matched_term_ids)
    key_offsets = run_offsets(keys)
    text_ids, term_ids = np.divmod(keys[key_offsets[:-1]], 1 << 32)
    return (
        SparseRows(
            term_ids,
            np.diff(key_offsets),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        ),
        vocabulary,
    )


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract terms from whitespace-free tokens, returning each term's source token index and the terms."""
    trimmed = pc.ascii_trim(pc.utf8_lower(tokens), _ASCII_PUNCTUATION)
    # Most tokens are a single word after trimming and can skip the slower regex split.
    is_alnum = pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False)
    parts, offsets = flatten_lists(
        pc.split_pattern_regex(trimmed.filter(~is_alnum), r"[^\pL\pM\pN]+")
    )
    words = pa.concat_arrays([trimmed.filter(is_alnum), parts])
    word_token_ids = np.concatenate(
        [
            np.flatnonzero(is_alnum),
            np.flatnonzero(~is_alnum)[offsets_to_row_indices(offsets)],
        ]
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.utf8_replace_slice(
            words.filter(word_lengths >= length), length, 1 << 31, "*"
        )
        for length in STEM_LENGTHS
    ]
    stem_token_ids = [word_token_ids[word_lengths >= length] for length in STEM_LENGTHS]
    return np.concatenate(
        [word_token_ids[word_lengths > 0], *stem_token_ids]
    ), pa.concat_arrays([words.filter(word_lengths > 0), *stems])
