"""Encode text as token IDs using a tokenizer file from the `tokenizers` library."""

import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gavelworks.llm.arrays import Words, sizes_to_offsets, runs, iter_word_sections

_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SAMPLE_TEXT = (
    "The café's  STRASSE, Straße.\nÉté and 12 unbelievably\tlong words (so-so)..."
)


class Encoder:
    """Encodes full texts. Stores the tokenizer definition, so executors don't need the file."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def vocabulary_size(self) -> int:
        """The maximum token ID plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text token counts, without adding special tokens."""
        encode = self.tokenizer.encode
        encoded = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        counts = np.array([len(ids) for ids in encoded], np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.int32), counts


class WordEncoder(Encoder):
    """Caches token IDs per word, for tokenizers that isolate letter sequences and drop whitespace.

    Produces the same IDs as `Encoder` at a fraction of the cost. Incompatible tokenizers raise
    `ValueError`. Each worker clears its cache when it exceeds `remembered_words` entries, which
    take about 160 bytes each. Long texts are encoded in chunks.
    """

    def __init__(self, tokenizer_file: str, remembered_words: int = 400_000):
        super().__init__(tokenizer_file)
        self._remembered_words = remembered_words
        self._forget()
        sample = pa.array([_SAMPLE_TEXT])
        if not np.array_equal(self.encode(sample)[0], Encoder.encode(self, sample)[0]):
            raise ValueError(f"{tokenizer_file} does not encode words independently")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text token counts, without adding special tokens."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        for rows, block in iter_word_sections(texts):
            block_ids, block_counts = self._encode_block(block)
            ids.append(block_ids)
            counts[rows] += block_counts
        return np.concatenate(ids), counts

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if max(len(self._entries), len(self._ids) // 8) > self._remembered_words:
            self._forget()
        words = Words(texts, _find_punctuation_after_letters)
        word_indices, unique_words = words.numbered()
        cache_indices = self._look_up(unique_words.to_numpy(zero_copy_only=False))
        starts = self._offsets[cache_indices][word_indices]
        counts = np.diff(self._offsets)[cache_indices][word_indices]
        return self._ids[runs(starts, counts)], np.diff(
            sizes_to_offsets(counts)[words.offsets]
        )

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Return the cache indices of the given unique words, encoding and caching any misses."""
        cache = self._entries
        n_cached = len(self._entries)
        cache_indices = np.array(
            [cache.setdefault(word, len(cache)) for word in words], np.int64
        )
        ids, end_offsets = [], []
        for word in words[cache_indices >= n_cached]:
            ids += self._encode_word(word.decode(errors="replace"))
            end_offsets.append(len(ids))
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.array(end_offsets, np.int64)
        )
        self._ids = np.append(self._ids, np.array(ids, np.int32))
        return cache_indices

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Latin-1 alphabetic words need no splitting, so call the model directly."""
        if _PLAIN_WORD.fullmatch(word):
            normalized = word.translate(self._spellings)
            return [token.id for token in self.tokenizer.model.tokenize(normalized)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from Latin-1 letters to their normalized, pre-tokenized forms."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        return {
            ord(char): pre_tokenizer.pre_tokenize_str(normalize(char))[0][0]
            for char in letters
        }


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return offsets of periods and commas after an ASCII letter, which never share its token."""
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_bytes = data[positions - 1] | 0x20
    return positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
