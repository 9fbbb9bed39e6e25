"""Byte-level byte pair encoding (BPE) and decoding of text columns.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore does not replay merges: it takes the longest matching token, tries shorter ones if that is
incompatible with the previous token, and backtracks from dead ends. Each position is abandoned at
most once, so encoding time is linear in the length of the text.
"""

import base64
import os
from array import array
from collections.abc import Callable, Mapping, Sized
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.llm.tasks import prepare_executors

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: matches contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all whitespace characters. Some other characters share these bytes.
_WHITESPACE_LEAD_BYTES = [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]

# Limit each of a Python worker's three caches to tens of megabytes.
_MAX_CACHE_SIZE = 1 << 19
_MAX_CACHE_KEY_LENGTH = 32

_ID_BYTES = 4
_NO_TOKEN = -1


class Tokenizer:
    """Encodes and decodes columns using a vocabulary that is broadcast once.

    Each line of `ranks_file` contains a Base64-encoded token and its rank. The file is read only on
    the driver. It defaults to `DEFAULT_RANKS` in the `TOKENIZER_DIR` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        prepare_executors(spark)
        ranks = read_ranks(ranks_file or _default_ranks_file())
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each full text as ids, without special tokens. Null or empty text yields `[]`."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        # Without the coalesce, Spark would chain this UDF into each Python UDF that reads the ids,
        # re-encoding the text for every one of them.
        return F.coalesce(encode(F.make_valid_utf8(column(text))), F.array())

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of `token_ids`, `n_tokens` and whether the round trip is `lossless`.

        This uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("token_ids array<int>, n_tokens bigint, lossless boolean")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            lossless = pc.equal(
                vocabulary.value.decode(ids), texts.fill_null("").cast(pa.binary())
            )
            fields = ids, ids.value_lengths().cast(pa.int64()), lossless
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "n_tokens", "lossless"]
            )

        return round_trip(F.make_valid_utf8(column(text)))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of token ids to bytes.

        A null array yields empty bytes. An array containing a null or unknown id yields null.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode(id_arrays: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_arrays)

        return decode(column(ids))


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _default_ranks_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a file of token ranks, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


class Vocabulary:
    """Token ranks, which also serve as ids, and the final merge that produces each token.

    Bytes are stored as Latin-1 strings, one character per byte, so the automaton can search them.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ids.items()}
        self._longest = max(map(len, self._ids))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in sorted(self._tokens.items()):
            if len(token) > 1:
                self._halves[rank] = pair = self._last_merge(token)
                self._merges[pair] = rank

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        # Splitting on spaces and looking up words in the piece cache is only valid for this pattern.
        by_words = self._pattern.pattern == SPLIT_PATTERN
        words, word_offsets = _split_into_words(texts.fill_null(""), by_words)
        dict_array = words.dictionary_encode()
        cache = self._pieces
        split = self._pattern.findall
        packed = [
            by_words
            and cache.get(word)
            or b"".join([cache[piece] for piece in split(word)])
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // _ID_BYTES
        encodings = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        token_ids = encodings.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )

    def decode(self, id_arrays: pa.ListArray) -> pa.BinaryArray:
        unknown_id = len(self._spellings) - 1
        ids = id_arrays.values.fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(pa.ListArray.from_arrays(id_arrays.offsets, tokens), b"")

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one match of the split pattern as packed token ids."""
        data = piece.encode().decode("latin-1")
        prefix_len = self._automaton.longest_prefix
        matches = self._matches
        compatible = self._pairs
        token_ids, stack, dead_ends = [], [], set()
        position = 0
        size = len(data)
        prev_token = _NO_TOKEN
        candidates = None
        while position < size:
            if candidates is None:
                lookahead = data[position : position + self._longest]
                candidates = iter(matches[lookahead[: prefix_len(lookahead)]])
            for token, length in candidates:
                if compatible[prev_token, token] and position + length not in dead_ends:
                    token_ids.append(token)
                    stack.append((position, prev_token, candidates))
                    position = position + length
                    prev_token = token
                    candidates = None
                    break
            else:
                dead_ends.add(position)
                token_ids.pop()
                position, prev_token, candidates = stack.pop()
        return array("i", token_ids).tobytes()

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same pair.

        Merges at the token boundary are undone in reverse rank order. The tokens are compatible
        unless the two subtokens that become adjacent would have merged before the undone merge.
        """
        rank_limit = float("inf")
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            left_rank = left if left in self._halves else -1
            right_rank = right if right in self._halves else -1
            if left_rank > right_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so a tie is also incompatible.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: str) -> tuple[int, int]:
        """Find the unique split of `token` into a compatible pair built by earlier merges."""
        for split in range(1, len(token)):
            parts = token[:split], token[split:]
            if all(
                len(part) == 1 or self._ids.get(part) in self._halves for part in parts
            ):
                left, right = map(self._ids.get, parts)
                if self._compatible(left, right):
                    return left, right
        raise ValueError(
            f"Token {self._ids[token]} is not the merge of two that rank before it."
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ids:
            automaton.add_word(token)
        return automaton

    @cached_property
    def _matches(self) -> "_Memo":
        """Cache of each automaton path's prefix tokens as (id, length) pairs, longest first."""

        def find_prefix_tokens(path: str) -> tuple[tuple[int, int], ...]:
            prefixes = (path[:length] for length in range(len(path), 0, -1))
            return tuple(
                (self._ids[part], len(part)) for part in prefixes if part in self._ids
            )

        return _Memo(find_prefix_tokens)

    @cached_property
    def _pairs(self) -> "_Memo":
        return _Memo(lambda pair: self._compatible(*pair))

    @cached_property
    def _pieces(self) -> "_Memo":
        return _Memo(self._encode_piece)

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        tokens = map(self._tokens.get, range(max(self._tokens) + 2))
        return pa.array(
            [None if token is None else token.encode("latin-1") for token in tokens]
        )


class _Memo(dict):
    """Memoizes a function for short keys. The cache is cleared when it is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Sized) -> object:
        result = self._function(key)
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


def _split_into_words(
    texts: pa.Array, split_on_spaces: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the index of each text's first word.

    Only splits before a space followed by non-whitespace, which is guaranteed to start a piece.
    The text data is not copied.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[
        offsets[0] : offsets[-1] if split_on_spaces else 0
    ]
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    word_starts = spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
    splits = np.sort(np.concatenate([offsets, offsets[0] + word_starts]), kind="stable")
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return words, splits.searchsorted(offsets)
