"""Tokenise texts inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keyloom.llm.arrays import EncodedWords, unpack_binary

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_DEFINITION_BYTES = 256 << 20
# Limits for the per-worker token cache: maximum number of words and maximum word length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 64

# A plain word consists of Latin letters, optionally followed by punctuation.
LETTERS = "".join(filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256))))
PUNCTUATION = '!"#$%&()*+,-./:;?'
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)")
# Synthetic text used to detect whether a tokenizer is sensitive to whitespace or neighbouring words.
PROBE_TEXT = (
    " The cat's  hat,\n\n12 345\tof the (naïve) end . . of\r\nit\x0b\x0c New York?! "
    + " ".join(f"a{char} {char}a" for char in LETTERS + PUNCTUATION)
)


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encode texts with a ``tokenizers`` definition that is broadcast to the executors.

    With ``plain_specials``, special token strings are encoded as plain text to prevent token injection.
    ``dtype`` is uint16 if every id, including ``end_id``, fits in it, and uint32 otherwise.

    If the tokenizer encodes words independently, each distinct word is encoded only once. Otherwise
    whole texts are encoded, which is several times slower.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        *,
        plain_specials: bool = False,
    ) -> None:
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition, plain_specials)
        self.end_id = end_id
        self.id_limit = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")
        self.by_word = _supports_wordwise_encoding(tokenizer, self.dtype)
        self._plain_specials = plain_specials
        # Workers reuse broadcast values across tasks, so anything cached in this dict is reused too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        state = self._state.value
        if "spellings" not in state:
            state["spellings"] = _WordTokenCache(
                _load_tokenizer(state["definition"], self._plain_specials), self.dtype
            )
        token_cache = state["spellings"]
        if self.by_word:
            words = EncodedWords(texts)
            ids, word_bounds = unpack_binary(
                token_cache.of_words(words.vocabulary).take(words.codes), self.dtype
            )
            bounds = word_bounds[words.bounds]
        else:
            ids, bounds = unpack_binary(
                pa.array(map(token_cache.of_text, texts.to_pylist()), pa.binary()),
                self.dtype,
            )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _WordTokenCache(dict):
    """Cache of token ids per word, as bytes. Eviction is LIFO, since common words tend to be seen first."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._code = dtype.char
        self._prepared_letters = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in LETTERS
        }

    def of_text(self, text: str) -> bytes:
        return array(
            self._code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def of_words(self, words: np.ndarray) -> pa.Array:
        encoded = pa.array(list(map(self.__getitem__, words)), pa.binary())
        for _ in range(len(self) - REMEMBERED_WORDS):
            self.popitem()
        return encoded

    def __missing__(self, word: str) -> bytes:
        """Encode an uncached word. Plain letters go directly to the model, as preprocessing costs more than tokenising."""
        if plain_match := PLAIN_WORD_PATTERN.fullmatch(word):
            tokens = self._model.tokenize(
                plain_match[1].translate(self._prepared_letters)
            )
            ids = (
                array(self._code, [token.id for token in tokens]).tobytes()
                + self[plain_match[2]]
            )
        else:
            ids = self.of_text(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids


def _load_tokenizer(definition: str, plain_specials: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to produce the model's input text."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _supports_wordwise_encoding(tokenizer: Tokenizer, dtype: np.dtype) -> bool:
    """Check that per-word and whole-text encoding match, and no added token can span words or occur in a plain word."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        text.split() != [text] or set(text) <= set(LETTERS + PUNCTUATION)
        for text in added_tokens
    ):
        return False
    token_cache = _WordTokenCache(tokenizer, dtype)
    return token_cache.of_text(PROBE_TEXT) == b"".join(
        token_cache[word] for word in PROBE_TEXT.split()
    )
