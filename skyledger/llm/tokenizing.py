"""Batch text encoding with the tokenizers library.

A byte-level BPE tokenizer encodes each word independently, and most words repeat. Texts are therefore split into
pieces at pre-tokenizer boundaries, and only cache misses are passed to the library. The token IDs are identical to
those from encoding the whole text. Other tokenizer types receive the texts unsplit.
"""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from skyledger.llm.texts import flatten_binary_array

# Per-encoder cache limits: number of pieces and bytes per piece. The cache is stored as two Arrow arrays, which use
# far less memory than the equivalent Python objects and let the worker release it afterwards.
_MOST_KNOWN_PIECES = 2**19
_LONGEST_KNOWN_PIECE = 32
_TOKEN_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

_BYTES = np.arange(256)
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_ASCII_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_WORD_TERMINATORS = b".,;:!?\n"


class Encoder:
    """Caching tokenizer built from a JSON definition, with special tokens, truncation and padding disabled."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # The library's cache outlives its tokenizer, so a reused worker would leak memory with every task.
            self._tokenizer.model._resize_cache(0)
        self._by_pieces = _supports_word_splitting(json.loads(definition))
        self._known = pa.record_batch([[], []], schema=_TOKEN_CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of UTF-8 texts and the ``len(texts) + 1`` offsets that delimit them."""
        data, text_offsets = flatten_binary_array(texts)
        is_split = (
            _find_safe_splits(data)
            if self._by_pieces
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )

        dict_encoded = pieces.dictionary_encode()
        packed, offsets = flatten_binary_array(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            packed.view(np.uint32),
            offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["piece"], distinct)
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct)), hit_idx)
        packed = pa.concat_arrays(
            [
                self._known["ids"].filter(indices.is_valid()),
                self._learn(distinct.take(miss_idx)),
            ]
        )
        return packed.take(np.argsort(np.append(hit_idx, miss_idx)))

    def _learn(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        packed = pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )
        if free_slots := _MOST_KNOWN_PIECES - len(self._known):
            is_cacheable = pc.less_equal(pc.binary_length(pieces), _LONGEST_KNOWN_PIECE)
            new_entries = pa.record_batch(
                [pieces, packed], schema=_TOKEN_CACHE_SCHEMA
            ).filter(is_cacheable)
            self._known = pa.concat_batches([self._known, new_entries[:free_slots]])
        return packed


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level BPE regex always splits, regardless of wider context.

    These are before a space adjacent to a visible ASCII character, and between a letter and punctuation or a newline.
    """
    is_visible = _IS_VISIBLE_ASCII[data]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_split[1:-1] |= (
        _IS_ASCII_LETTER[data[:-1]] & np.isin(_BYTES, list(_WORD_TERMINATORS))[data[1:]]
    )
    return is_split


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            _is_never_split(token) for token in definition.get("added_tokens") or ()
        )
    )


def _is_never_split(added_token: dict) -> bool:
    is_context_dependent = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not is_context_dependent and set(added_token["content"].encode()).isdisjoint(
        b" " + _WORD_TERMINATORS
    )
