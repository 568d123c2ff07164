"""Pretrained tokenizers, loaded from a vocabulary file for use in Spark tasks."""

import hashlib
import os
import string
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from wildledger.llm.arrays import counts_to_offsets, batch_slices
from wildledger.llm.tasks import WorkerSingleton
from wildledger.llm.texts import SPACE, as_binary, binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MEMO_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**12

# Byte class lookup tables. No two-byte UTF-8 character from U+00C0 onwards is whitespace.
_PRINTABLE = np.isin(range(256), range(0x21, 0x7F))
_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
_VISIBLE_UTF8_LEAD_BYTE = np.isin(range(256), range(0xC3, 0xE0))


class Tokenizer:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) tokenizer whose vocabulary is broadcast to the executors.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. Encoding does not add special tokens, truncate
    or pad. Special-token strings inside texts get the library's default handling.

    Set ``splits_at_spaces`` only if splitting a text at the end of each word leaves its tokens unchanged,
    as it does for typical byte-level and word-level BPE vocabularies. Each distinct word is then
    encoded once and cached, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, splits_at_spaces: bool = False):
        vocab_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if vocab_path.suffix not in _BACKENDS:
            raise ValueError(
                f"A vocabulary file ends in {' or '.join(_BACKENDS)}: {vocab_path}"
            )
        backend_cls = _BACKENDS[vocab_path.suffix]
        vocabulary = vocab_path.read_bytes()
        library_version = f"{backend_cls.library} {version(backend_cls.library)}\n"
        self.version = hashlib.sha256(library_version.encode() + vocabulary).hexdigest()
        self._splits_at_spaces = splits_at_spaces
        self._encoder = WorkerSingleton(
            spark,
            lambda vocab_bytes: _CachingEncoder(backend_cls(vocab_bytes)),
            vocabulary,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each text. Null texts produce empty lists."""
        encoder = self._encoder.get()
        return (
            encoder.by_word(texts)
            if self._splits_at_spaces
            else encoder.whole(as_binary(texts))
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoder.get().backend.decode(ids)


class _JsonBackend:
    library = "tokenizers"

    def __init__(self, vocabulary: bytes):
        # Default to a single thread, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(vocabulary)
        self._model.no_truncation()
        self._model.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids, skip_special_tokens=False)


class _SentencePieceBackend:
    library = "sentencepiece"

    def __init__(self, vocabulary: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids)


_BACKENDS = {".json": _JsonBackend, ".model": _SentencePieceBackend}


class _CachingEncoder:
    """A backend wrapper that caches token ids for the first words seen, which tend to include the frequent ones."""

    def __init__(self, backend: _JsonBackend | _SentencePieceBackend):
        self.backend = backend
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def whole(self, texts: pa.BinaryArray) -> pa.ListArray:
        counts, ids = [], [np.zeros(0, np.int32)]
        for batch in batch_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            encoded = self.backend.encode(
                [text.decode(errors="replace") for text in texts[batch].to_pylist()]
            )
            counts += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
        return pa.ListArray.from_arrays(counts_to_offsets(counts), np.concatenate(ids))

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        match_idx = pc.index_in(self._words, value_set=words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = self.whole(new_words)
        ids = pa.concat_arrays([self._ids.filter(match_idx.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _MEMO_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: at text boundaries, and before a space, newline, comma or period that ends a word.

    Detection is conservative: a word must end in a character known to be visible (before whitespace) or a letter
    (before punctuation). A newline between two visible characters becomes its own segment.
    """
    inner = data[2:-1]
    delimiter_idx = (
        np.flatnonzero(
            (inner == SPACE)
            | (inner == ord("\n"))
            | (inner == ord(","))
            | (inner == ord("."))
        )
        + 2
    )
    delimiter = data[delimiter_idx]
    prev_byte = data[delimiter_idx - 1]
    after_visible = (
        _PRINTABLE[prev_byte] | _VISIBLE_UTF8_LEAD_BYTE[data[delimiter_idx - 2]]
    )
    ends_word = np.where(delimiter <= SPACE, after_visible, _LETTER[prev_byte])
    is_single_newline = (
        after_visible
        & (delimiter == ord("\n"))
        & (_PRINTABLE | _VISIBLE_UTF8_LEAD_BYTE)[data[delimiter_idx + 1]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx[ends_word]] = is_boundary[
        delimiter_idx[is_single_newline] + 1
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
