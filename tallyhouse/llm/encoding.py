"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    expand_spans,
    chunk_texts,
)

_REMEMBERED_BYTES = 2**23
_BYTES_PER_CALL = 2**12


class Encoder:
    """Caching encoder equivalent to tokenizing each full text without adding special tokens.

    Most words in a corpus are repeats. When the tokenizer is guaranteed not to look across word
    boundaries, texts are split at those boundaries and only uncached pieces are tokenized.
    """

    def __init__(self, tokenizer_json: str, dtype: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._pieces = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        if self._token_bytes is None:
            ids_per_text = [self._tokenize(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        while self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_the_rarer_half()
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, build_binary_array(data, boundaries)]
        ).dictionary_encode()
        piece_indices = dict_array.indices[num_cached:].to_numpy()
        self._learn(dict_array.dictionary[num_cached:])
        self._pieces = dict_array.dictionary
        self._uses = np.pad(self._uses, (0, len(self._pieces) - num_cached))
        self._uses += np.bincount(piece_indices, minlength=len(self._pieces))
        ids, offsets = self._recall(piece_indices)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _tokenize(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self._ids.dtype)

    def _learn(self, pieces: pa.Array) -> None:
        """Batch-tokenize and cache pieces, using token byte lengths to find each piece's ids."""
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        chunks = chunk_texts(pieces, _BYTES_PER_CALL)
        ids = np.concatenate(
            [self._tokenize(texts[chunk].tolist()) for chunk in chunks]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_to_bytes(pieces)[1][1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _recall(self, piece_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[piece_indices]
        lengths = self._offsets[piece_indices + 1] - starts
        return self._ids[expand_spans(starts, lengths)], lengths_to_offsets(lengths)

    def _forget_the_rarer_half(self) -> None:
        top_indices = np.argsort(-self._uses)[: len(self._uses) // 2]
        self._ids, self._offsets = self._recall(top_indices)
        self._pieces, self._uses = (
            self._pieces.take(top_indices),
            self._uses[top_indices],
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id for a plain byte-level BPE, otherwise None.

    These tokenizers always split between a non-whitespace character and following whitespace.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        config.get("normalizer") is None
        and (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds after known non-whitespace.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or
    E3, so any such character is treated as possible whitespace.
    """
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    maybe_whitespace = (prev1 > 0x7F) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[(prev1 > ord(" ")) & ~maybe_whitespace]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
