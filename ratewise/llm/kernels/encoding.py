"""Batch-encode texts to token ids, caching results so that each distinct word is tokenized only once."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ratewise.llm.kernels.arrays import (
    SPACE,
    to_binary_array,
    to_bytes_and_offsets,
    make_list_array,
    lengths_to_offsets,
)

MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 2000
MAX_WHITESPACE_CODE_POINT = 0x3000

# Bit flags for the delimiter after a word: GAP is a space or line feed, MARK is punctuation.
GAP, MARK = 1, 2


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table from a word's last two bytes to the delimiter types that end it.

    ``GAP`` ends a word after any visible character, and ``MARK`` only after a letter.
    """
    boundary_table = np.zeros((256, 256), np.uint8)
    boundary_table[:, SPACE + 1 :] = GAP
    for character in map(chr, range(SPACE + 1, MAX_WHITESPACE_CODE_POINT + 1)):
        *leading_bytes, last_byte = character.encode()
        if character.isspace():
            boundary_table[leading_bytes[-1], last_byte] = 0
        elif character.isalpha() and len(leading_bytes) < 2:
            boundary_table[
                leading_bytes[0] if leading_bytes else slice(None), last_byte
            ] |= MARK
    return boundary_table


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, whose tokens reproduce the text exactly and never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str, dtype: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(dtype)
        self.by_word = _supports_per_word_encoding(self.tokenizer)
        token_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        self.endings = _build_word_boundary_table()
        self.followers = np.zeros(256, np.uint8)
        (
            self.followers[list(b" \n")],
            self.followers[list(string.punctuation.encode())],
        ) = (GAP, MARK)
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(token.content.encode())
            self.followers[list(token.content.encode())] = 0
        self.token_bytes = np.bincount(
            list(token_lengths), list(token_lengths.values())
        ).astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of positions where the pre-tokenizer is guaranteed to split."""
        delimiter_flags = self.followers[data]
        candidates = np.flatnonzero(delimiter_flags[2:]) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            delimiter_flags[candidates]
            & self.endings[data[candidates - 2], data[candidates - 1]]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string()).to_pylist()
        [encoding] = self.tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.dtype)
        return make_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]),
                to_bytes_and_offsets(words)[1],
            ),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing and caching any cache misses."""
        if self.words.nbytes + self.word_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the input words rather than on the cache, to keep it small.
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(False)
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *map(self._encode_words, batches)]
        )
        self.words = pa.concat_arrays([self.words, new_words])
        return self.word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        if not self.by_word:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids_per_text = pa.array(
                [encoding.ids for encoding in encodings], self.word_ids.type
            )
            return (
                ids_per_text.flatten().to_numpy(),
                ids_per_text.offsets.to_numpy().astype(np.int64),
            )
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids_per_word.flatten().to_numpy(), offsets.astype(np.int64)
