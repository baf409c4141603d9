"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trendspark.llm.batches import pack_binary, unpack_binary

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Batch encoder that matches the tokenizer's ``encode`` with ``add_special_tokens=False``.

    A plain byte-level tokenizer never merges across a word's leading space. For such tokenizers,
    texts are split at those spaces and each distinct word is encoded once, saving most of the work.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text

        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat token id array and the offsets delimiting each text."""
        if not self._by_word:
            ids = [self._ids(text) for text in texts]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pack_binary(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = unpack_binary(
            self._encode_words(words.dictionary).take(words.indices)
        )
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return (
            id_bytes.view(ID_TYPE),
            byte_offsets[first_word_indices] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = unpack_binary(words)
        starts = offsets[:-1]
        padded = np.append(data, np.uint8(0))
        can_concat = (padded[starts] == ord(" ")) & self._opens_word[padded[starts + 1]]
        can_concat &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_CALL] = False
        chunks = pack_binary(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._ids, chunks)])
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return pack_binary(ids, np.searchsorted(token_ends, offsets, side="right"))

    def _ids(self, text: pa.Scalar) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _preserves_word_boundaries(config: dict) -> bool:
    """Return whether tokens reproduce the text byte for byte and never span the start of a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_keys = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_keys))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
