"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
their concatenated text encodes to the same two tokens (Berglund and van der Merwe, 2023). Each prefix
of a text therefore has exactly one possible last token: the one ending there that is compatible with
the last token of the preceding prefix. A single pass finds them all, in time linear in the text length.

Each input row produces one output row, regardless of its `doc_id`. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrays import lengths_to_offsets, slice_batches
from kindred.llm.documents import id_column, select_texts, use_small_batches
from kindred.llm.tokenizer import BYTE_SYMBOLS, Encoder, Vocabulary

# Code point offset that makes a word-final byte symbol distinct from the plain symbol.
WORD_END_SHIFT = 0x200

CACHED_PAIRS = 200_000


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each document as token `ids`, matching the tokenizers library without special tokens added.

    Null or empty text produces no ids, and long text is never truncated. `with_decoded` also adds the
    `decode` output for the ids, in the same pass.
    """
    use_small_batches(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = vocabulary.load(PrefixEncoder).encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
            }
            if with_decoded:
                columns["decoded"] = vocabulary.load(Decoder).decode(columns["ids"])
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into `decoded` text, including special tokens. Null and unknown ids are skipped."""
    vocabulary = Vocabulary(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": vocabulary.load(Decoder).decode(batch["ids"]),
                }
            )

    ids = F.expr("CAST(nvl(ids, array()) AS array<int>) AS ids")
    return encoded.select(id_column(), ids).mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )


class PrefixEncoder(Encoder):
    """BPE encoder that derives each piece's ids from a table of the last token of every prefix.

    The tokenizers library normalises and pre-tokenizes the text. Internally, tokens are identified by
    rank: byte symbols first, then one token per merge.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        _validate_bpe_options(spec)
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = spec["model"]
        symbols = patterns = [chr(code_point) for code_point in BYTE_SYMBOLS.values()]
        self.end_shift = WORD_END_SHIFT if model["end_of_word_suffix"] else 0
        if self.end_shift:
            patterns = symbols + [
                chr(ord(symbol) + self.end_shift) for symbol in symbols
            ]
            symbols = symbols + [
                symbol + model["end_of_word_suffix"] for symbol in symbols
            ]
        self.n_symbols = len(symbols)
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        self.parts: list[tuple[int, int]] = [(rank, rank) for rank in ranks.values()]
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not make a new token from older ones"
                )
            ranks[left + right] = len(ranks)
            self.parts.append((ranks[left], ranks[right]))
        self.merges = {
            pair: rank for rank, pair in enumerate(self.parts) if rank >= self.n_symbols
        }
        self.ids = [model["vocab"][token] for token in ranks]
        self.automaton, self.lengths = self._index(list(patterns))
        self.are_compatible = lru_cache(CACHED_PAIRS)(self._stay_apart)

    def text_ids(self, text: str) -> list[int]:
        ids, normalizer = [], self.library.normalizer
        for index, part in enumerate(self.added_pattern.split(text)):
            if index % 2:
                ids.append(self.added[part])
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normalized):
                    ids += self.piece_ids(piece)
        return ids

    def piece_ids(self, piece: str) -> list[int]:
        piece = piece[:-1] + chr(ord(piece[-1]) + self.end_shift)
        last_tokens = [-1] * len(piece)
        lengths = self.lengths
        are_compatible = self.are_compatible
        for end, token in self.automaton.iter(piece):
            if last_tokens[end] < 0 and (
                lengths[token] > end
                or are_compatible(last_tokens[end - lengths[token]], token)
            ):
                last_tokens[end] = token

        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(self.ids[last_tokens[end]])
            end -= lengths[last_tokens[end]]
        return ids[::-1]

    def _index(self, patterns: list[str]) -> tuple[ahocorasick.Automaton, list[int]]:
        """Return an Aho-Corasick automaton matching the tokens that end at each position, and all token lengths.

        The automaton excludes tokens that are unreachable because an earlier merge always takes precedence.
        """
        is_reachable = [True] * self.n_symbols
        for (left, right), rank in self.merges.items():
            patterns.append(patterns[left] + patterns[right])
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self._stay_apart(left, right, rank)
            )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            if is_reachable[rank]:
                automaton.add_word(pattern, rank)
        automaton.make_automaton()
        return automaton, [len(pattern) for pattern in patterns]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge with a rank below `rank_limit` crosses the boundary between two tokens.

        Merges at the boundary are undone in reverse order. On equal ranks, the leftmost merge takes precedence.
        """
        while self.merges.get((left, right), inf) >= rank_limit:
            if max(left, right) < self.n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class Decoder:
    """Decodes ids via a lookup table: as bytes with a byte-level decoder, or as space-separated tokens without one."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.is_byte_level = spec["decoder"] is not None
        if self.is_byte_level and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"Cannot decode with {spec['decoder']['type']}")
        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        symbol_to_byte = {
            chr(code_point): byte for byte, code_point in BYTE_SYMBOLS.items()
        }
        token_bytes: list[bytes | None] = [None] * (max(token_to_id.values()) + 2)
        for token_text, token_id in token_to_id.items():
            is_bytes = self.is_byte_level and symbol_to_byte.keys() >= set(token_text)
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token_text))
                if is_bytes
                else token_text.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self.is_byte_level else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _validate_bpe_options(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported_options += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("The tokenizer is not a byte-level BPE")
    if unsupported_options:
        raise ValueError(f"Cannot encode with {', '.join(unsupported_options)}")
