"""Columns that encode texts into token ids and decode them, for a `tokenizer.json` of the tokenizers library.

A null text or a null list of ids is an empty one. Texts are encoded whole, each on its own and without added
special tokens, truncation or padding; a special token that is spelled out in a text becomes its id. Nothing is
shuffled, and the tokenizer's file needs to exist only where the job is submitted.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stationcast.llm.common.arrays import flatten_lists, to_list_array
from stationcast.llm.common.tasks import (
    apply_to_slices,
    get_value_lengths,
    iter_slices,
    sanitize_text,
)
from stationcast.llm.tokens.bpe import Decoder, SpeculativeEncoder
from stationcast.llm.tokens.plain_words import Encoder, with_fast_path

# How many distinct words, with their ids, a Python worker remembers. Each takes some 40 bytes.
WORD_CACHE_SIZE = 1 << 20

# The text that is encoded at once, the new words that are merged at once, and the pieces that a memory may be in.
_BYTES_AT_ONCE = 3 << 20
_WORDS_AT_ONCE = 1 << 13
_MAX_CHUNKS = 256
_EMPTY_TOKEN_IDS = pa.array([], pa.list_(pa.int32()))


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """The ids of `text` by speculative BPE. They equal those of the tokenizers library."""
    definition = read_tokenizer_definition(tokenizer_file)
    SpeculativeEncoder.check(json.loads(definition)["model"])

    def encode_slice(texts: pa.Array) -> pa.ListArray:
        return speculative_encoder(definition)(texts)

    return apply_to_slices(
        sanitize_text(text),
        encode_slice,
        "array<int>",
        _BYTES_AT_ONCE,
        max_rows=_BYTES_AT_ONCE,
    )


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The text of `ids` as the tokenizers library decodes it, with special tokens. Null and unknown ids are skipped."""
    definition = read_tokenizer_definition(tokenizer_file)
    return apply_to_slices(
        col(ids) if isinstance(ids, str) else ids,
        lambda lists: _load_decoder(definition)(lists),
        "string",
    )


def read_tokenizer_definition(tokenizer_file: str) -> str:
    return Path(tokenizer_file).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def speculative_encoder(definition: str) -> Encoder:
    encoder = SpeculativeEncoder(definition)
    tokenizer = _load_hf_tokenizer(definition)
    if not _encodes_words_independently(tokenizer):
        return encoder
    return CachedWordEncoder(with_fast_path(tokenizer, encoder, encoder.encode_pieces))


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encoder:
    """An encoder that leaves all merging to the tokenizers library."""
    # A task has one core. The library's own threads would each grow a heap and gain nothing.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = _load_hf_tokenizer(definition)

    def ids_of(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _encodes_words_independently(tokenizer):
        return lambda texts: pa.array(
            map(ids_of, texts.to_pylist()), pa.list_(pa.int32())
        )

    # No word holds a line break, so as a token of its own it can part many words in one call.
    tokenizer.add_special_tokens(["\n"])
    parting = tokenizer.token_to_id("\n")

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids = np.array(ids_of("\n".join(["", *words.to_pylist(), ""])), np.int32)
        return to_list_array(
            ids[ids != parting],
            np.flatnonzero(ids == parting) - np.arange(len(words) + 1),
        )

    model_alone = Tokenizer(tokenizer.model)
    suffix = tokenizer.model.end_of_word_suffix
    final_ids = np.array(
        [
            number
            for token, number in model_alone.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        encoded = model_alone.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded[0].ids, np.int32)
        return to_list_array(
            ids, np.append(0, np.flatnonzero(np.isin(ids, final_ids, kind="table")) + 1)
        )

    return CachedWordEncoder(with_fast_path(tokenizer, encode_words, encode_pieces))


class CachedWordEncoder:
    """Encodes texts word by word, and passes on only the words that it has not met lately."""

    def __init__(self, encode_words: Encoder, capacity: int = WORD_CACHE_SIZE) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": _EMPTY_TOKEN_IDS}
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = flatten_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        words = words.dictionary_encode()
        ids, offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, offsets[word_offsets])

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        # Hashing the few words that are asked for takes far less memory than hashing all that are known.
        places = pc.index_in(self._known["word"], value_set=distinct)
        met = places.drop_null().to_numpy()
        unmet = np.delete(np.arange(len(distinct)), met)
        found = [
            *self._known["ids"].filter(places.is_valid()).chunks,
            self._learn(distinct.take(unmet)),
        ]
        return pa.concat_arrays(found).take(np.argsort(np.concatenate([met, unmet])))

    def _learn(self, words: pa.Array) -> pa.ListArray:
        portions = iter_slices(get_value_lengths(words), max_rows=_WORDS_AT_ONCE)
        ids = pa.concat_arrays(
            [_EMPTY_TOKEN_IDS, *(self._encode_words(words[rows]) for rows in portions)]
        )
        known = pa.concat_tables([self._known, pa.table({"word": words, "ids": ids})])
        # Words are in the order in which they were first met, so the frequent ones stay.
        known = (
            known if len(known) <= self._capacity else known[: self._capacity * 3 // 4]
        )
        self._known = (
            known if known["word"].num_chunks <= _MAX_CHUNKS else known.combine_chunks()
        )
        return ids


@lru_cache(maxsize=1)
def _load_decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _load_hf_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer marks the ends of words and drops the white space between them."""
    if (
        not getattr(tokenizer.model, "end_of_word_suffix", None)
        or tokenizer.pre_tokenizer is None
    ):
        return False
    pieces = [
        piece
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a \t\n\v\f\rb ")
    ]
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return pieces == ["a", "b"] and all(
        content.split() == [content] for content in added
    )
