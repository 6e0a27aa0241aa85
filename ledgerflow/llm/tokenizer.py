"""Byte-level BPE tokenization of text blocks. The tokenizers library encodes each distinct word only once."""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerflow.llm.text_blocks import TextBlock, sizes_to_bounds, build_byte_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Larger blocks have a higher share of duplicate words.
ENCODING_BLOCK_BYTES = 4 << 20

# Size limit, in words, of each task's token id cache.
_WORD_CACHE_SIZE = 400_000

# Words that the pre-tokenizer never splits: an optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]*$"
# This byte never occurs in valid UTF-8, so no BPE merge crosses it.
_SEPARATOR = 0xFF
_WORDS_PER_STRING = 128

# The vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)],
    "<u2",
)

_IS_VISIBLE_BYTE = build_byte_mask(range(0x21, 0x7F))
_IS_LETTER_BYTE = build_byte_mask(range(0x41, 0x5B)) | build_byte_mask(
    range(0x61, 0x7B)
)
# UTF-8 lead bytes that never start a whitespace character.
_LEAD_OF_TWO = build_byte_mask(range(0xC3, 0xE0))
_LEAD_OF_THREE = build_byte_mask(range(0xE4, 0xF0))
_BREAK = build_byte_mask(b" \n")
_PUNCTUATION = build_byte_mask(b".,;:!?")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a tokenizer file and broadcast it for ByteBpe. Defaults to DEFAULT_VOCABULARY in $TOKENIZER_DIR."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    if not _can_encode_by_word(json.loads(tokenizer_json)):
        raise ValueError(
            "the tokenizer must be a byte-level BPE whose tokens spell the text exactly"
        )
    return spark.sparkContext.broadcast({"definition": tokenizer_json})


def find_word_boundaries(texts: TextBlock) -> np.ndarray:
    """Return the text boundaries and the offsets where the byte-level pre-tokenizer splits regardless of context.

    These split points are a space or line feed after a visible character, punctuation after a letter, and the start
    of a line after a single line feed. The text on either side of a split point can be encoded independently.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((_BREAK | _PUNCTUATION).take(data))
    delimiter, prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in range(4)
    )
    after_visible = (
        _IS_VISIBLE_BYTE[prev1] | _LEAD_OF_TWO[prev2] | _LEAD_OF_THREE[prev3]
    )
    split_points = candidates[
        np.where(_BREAK[delimiter], after_visible, _IS_LETTER_BYTE[prev1])
    ]
    is_boundary[split_points] = True
    line_starts = split_points[data[split_points] == ord("\n")] + 1
    is_boundary[line_starts[_IS_VISIBLE_BYTE[data.take(line_starts, mode="clip")]]] = (
        True
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """Per-task tokenizer. Token ids are stored in a flat array with ``bounds`` offsets, as in a TextBlock."""

    def __init__(self, vocabulary: Broadcast):
        # Workers cache broadcast values across tasks, so the vocabulary is loaded once per worker.
        worker_cache = vocabulary.value
        if "loaded" not in worker_cache:
            worker_cache["loaded"] = _load_tokenizer(worker_cache["definition"])
        self._library, self._spellings = worker_cache["loaded"]
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self.widths = np.diff(self._spellings.bounds)
        self.id_type = np.dtype("<u2" if len(self.widths) <= 1 << 16 else "<u4")

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and bounds matching the library's encoding of each full text, adding no special tokens."""
        word_bounds = find_word_boundaries(texts)
        words = TextBlock(texts.data, word_bounds).arrow().dictionary_encode()
        encoded = TextBlock.of(self._packed_ids(words.dictionary).take(words.indices))
        bounds = encoded.bounds[np.searchsorted(word_bounds, texts.bounds)]
        return encoded.data.view(self.id_type), bounds // self.id_type.itemsize

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> TextBlock:
        """Decode token ids to raw bytes."""
        tokens = self._spellings.take(ids)
        return TextBlock(tokens.data, tokens.bounds[bounds])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode token ids to strings. Invalid UTF-8 becomes replacement characters, as in the tokenizers library."""
        texts = self.spell(ids, bounds)
        try:
            return texts.arrow().cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.values()], pa.string()
            )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct words, encoding only the cache misses."""
        if len(self._known_words) > _WORD_CACHE_SIZE:
            self._known_words = self._known_ids = words[:0]
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known_words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words.take(misses).view(pa.large_string()), _PLAIN_WORD
            )
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])

        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._known_words
        ) + np.arange(len(misses))
        self._known_words = pa.concat_arrays(
            [self._known_words, plain_words, other_words]
        )
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._merged(plain_words),
                self._split_and_merged(other_words),
            ]
        )
        return self._known_ids.take(cache_indices[:-1])

    def _merged(self, plain_words: pa.Array) -> pa.Array:
        """Encode plain words without pre-tokenization, concatenating them to amortize the high per-string overhead."""
        words = TextBlock.of(plain_words)
        text = (
            _BYTE_TO_UNICODE[np.insert(words.data, words.bounds[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_bounds = [
            *(words.bounds + np.arange(len(words) + 1))[::_WORDS_PER_STRING],
            len(text),
        ]
        chunks = [text[start:end] for start, end in pairwise(chunk_bounds)]
        ids = self._ids_of(Tokenizer(self._library.model), chunks)
        return self._by_word(
            ids[ids != self._library.token_to_id(chr(_BYTE_TO_UNICODE[_SEPARATOR]))],
            words,
        )

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        ids = self._ids_of(
            self._library,
            words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist(),
        )
        return self._by_word(ids, TextBlock.of(words))

    def _ids_of(self, tokenizer: Tokenizer, strings: list[str]) -> np.ndarray:
        """Encode the strings as one sequence to stay single-threaded, since each task is allocated one core."""
        [encoding] = tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _by_word(self, ids: np.ndarray, words: TextBlock) -> pa.Array:
        bounds = np.searchsorted(sizes_to_bounds(self.widths[ids]), words.bounds)
        return TextBlock(ids.view(np.uint8), bounds * ids.itemsize).arrow()


def _can_encode_by_word(config: dict) -> bool:
    """Check that a tokenizer only does byte-level splits and BPE merges, and no special token spans a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    special_tokens = TextBlock.of([token["content"] for token in added_tokens])
    separator = chr(_BYTE_TO_UNICODE[_SEPARATOR])
    incompatibilities = [
        [token for token in model["vocab"] if separator in token] != [separator],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"] or model.get("dropout") or model.get("ignore_merges"),
        any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
        any(re.match(_PLAIN_WORD, token["content"]) for token in added_tokens),
        len(find_word_boundaries(special_tokens)) > len(special_tokens.bounds),
    ]
    return not any(incompatibilities)


def _load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, TextBlock]:
    """Load the tokenizer and build a lookup table from token id to raw bytes."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    unicode_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_UNICODE.tolist())
    }
    added = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    id_to_bytes = {
        token_id: (
            added[token_id].encode()
            if token_id in added
            else token.translate(unicode_to_byte).encode("latin-1")
        )
        for token, token_id in tokenizer.get_vocab().items()
    }
    return tokenizer, TextBlock.of(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )
