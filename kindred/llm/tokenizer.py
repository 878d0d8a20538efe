"""Tokenization inside Spark tasks, producing the same token IDs as the tokenizers library."""

import json
import re
import string
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kindred.llm.arrays import (
    as_binary,
    chain_hashes,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Per-worker cache capacity, at 64 bytes per entry. Only words shorter than KEY_BYTES are cached.
CACHED_WORDS = 1_000_000
KEY_BYTES = 24

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {byte: byte for byte in PRINTABLE_BYTES} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)))
}

# Normalization and pre-tokenization for vocabularies with end-of-word markers. No step uses context across whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Plain words are Latin-1 letters plus optional trailing punctuation. The steps above only lowercase and split the two.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_PUNCTUATION = "!#$%&)*,.:;?"
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{TRAILING_PUNCTUATION}]*$"
PLAIN_PIECE_PATTERN = re.compile(f"[{LETTERS.lower()}]+")


class Vocabulary:
    """A tokenizer JSON definition, broadcast to the executors once. Its size is independent of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def load[Tool](self, kind: type[Tool]) -> Tool:
        """Return an encoder or decoder of class `kind`, built once per worker and cached across tasks."""
        worker_cache = self._shared.value
        if kind.__name__ not in worker_cache:
            worker_cache[kind.__name__] = kind(worker_cache["definition"])
        return worker_cache[kind.__name__]


class WordCache:
    """Encodes words on demand and caches their token IDs in an array-backed hash table with vectorized lookups.

    On a hash collision, the most recent word overwrites the slot. When the table is full, the newer half
    of the entries is evicted, since frequent words tend to be seen first.
    """

    def __init__(self, encode_fn: Callable[[str], list[int]]):
        self.encode, self.n_words = encode_fn, 0
        self.slots = np.zeros(4 * CACHED_WORDS, np.int32)
        self.keys = np.zeros((CACHED_WORDS, KEY_BYTES // 8), np.uint64)
        self.offsets = np.zeros(CACHED_WORDS + 1, np.int32)
        self.ids = np.zeros(5 * CACHED_WORDS, np.uint32)

    def ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token IDs as packed uint32 bytes, encoding any cache misses."""
        padded = pc.binary_slice(
            pc.ascii_rpad(words, KEY_BYTES).cast(pa.binary()), 0, KEY_BYTES
        )
        keys = from_binary(padded, np.uint64)[0].reshape(-1, KEY_BYTES // 8)
        slots = (reduce(chain_hashes, keys.T) % np.uint64(len(self.slots))).astype(
            np.intp
        )
        entries = self.slots.take(slots)
        is_miss = (entries >= self.n_words) | (
            self.keys.take(entries, axis=0) != keys
        ).any(axis=1)

        encoded = [
            self.encode(word)
            for word in words.filter(is_miss).to_numpy(zero_copy_only=False)
        ]
        new_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        new_lengths = np.fromiter(map(len, encoded), np.int32)
        starts = self.offsets.take(entries)
        lengths = np.where(is_miss, 0, self.offsets.take(entries + 1) - starts)
        cached_ids = as_binary(
            self.ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

        fits_key = pc.binary_length(words).to_numpy()[is_miss] < KEY_BYTES
        self._add(
            slots[is_miss][fits_key],
            keys[is_miss][fits_key],
            new_ids[np.repeat(fits_key, new_lengths)],
            new_lengths[fits_key],
        )
        return pc.replace_with_mask(
            cached_ids,
            pa.array(is_miss),
            as_binary(new_ids, lengths_to_offsets(new_lengths)),
        )

    def _add(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        start = self.n_words
        end = self.n_words + len(keys)
        offset = self.offsets[self.n_words]
        if end > len(self.keys) or offset + len(ids) > len(self.ids):
            self.n_words //= 2
            return
        self.slots[slots], self.keys[start:end], self.n_words = (
            np.arange(start, end),
            keys,
            end,
        )
        self.offsets[start : end + 1], self.ids[offset : offset + len(ids)] = (
            offset + lengths_to_offsets(lengths),
            ids,
        )


class Encoder:
    """Encodes text with the tokenizers library, without added special tokens, truncation or padding.

    If the tokenizer encodes words independently, each distinct word is encoded once and the token IDs
    are concatenated per text. Otherwise, it falls back to encoding each text in full.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.is_by_words = _encodes_words_independently(json.loads(definition))
        self.words = WordCache(self._word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat uint32 array, along with each text's offset into it."""
        if not self.is_by_words:
            ids_per_text = [self.text_ids(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets(list(map(len, ids_per_text)))
        words, word_offsets = split_words(texts)
        unique_words = words.dictionary
        is_plain = pc.match_substring_regex(unique_words, PLAIN_WORD_PATTERN)
        base_words = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(unique_words, TRAILING_PUNCTUATION)),
            unique_words,
        )
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(unique_words, LETTERS), ""
        ).dictionary_encode()
        punctuation_ids = self.words.ids_of(punctuation.dictionary).take(
            punctuation.indices
        )
        encoded = pc.binary_join_element_wise(
            self.words.ids_of(base_words), punctuation_ids, b""
        )
        ids, offsets = from_binary(encoded.take(words.indices), np.uint32)
        return ids, offsets[word_offsets]

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as in `encode`, appending `end_id` to each one."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def text_ids(self, text: str) -> list[int]:
        """Return the token IDs for arbitrary raw text."""
        return self.library.encode(text, add_special_tokens=False).ids

    def piece_ids(self, piece: str) -> list[int]:
        """Return the token IDs for one normalized, pre-tokenized piece already mapped to byte-level symbols."""
        return [token.id for token in self.model.tokenize(piece)]

    def _word_ids(self, word: str) -> list[int]:
        if not PLAIN_PIECE_PATTERN.fullmatch(word):
            return self.text_ids(word)
        return self.piece_ids(
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        )


def _encodes_words_independently(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": WORD_SPLITTERS}
        and all(
            re.fullmatch(r"<\S*", token["content"]) for token in config["added_tokens"]
        )
    )
