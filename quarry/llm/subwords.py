"""Subword ids of texts by a public tokenizer file, for operators that work on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import small_batches

TOKENIZER = "word_bpe_49k.json"
MOST_WORDS = 800_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _parts(word: str) -> int:
    """1 for a word of Latin letters, 2 if one visible ASCII character follows, else 0."""
    letters, parts = (word, 1) if word.isalpha() else (word[:-1], 2)
    if not letters.isalpha() or parts == 2 and not "!" <= word[-1] <= "~":
        return 0
    # beyond these, and for the dotted capital I, normal forms may hold marks
    return parts if letters.isascii() or max(letters) < "\u0250" and "\u0130" not in letters else 0


class Encoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, without special tokens.

    A tokenizer that drops white space and case gives each word the same ids in every
    text.  Words then keep their ids from text to text, up to ``MOST_WORDS`` of them.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        pair, one, two = self._encode(["a b", "a", "b"])
        lower, upper = self._encode(["ab", "AB"])
        self._splits = pair == one + two and lower == upper
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_part = np.zeros(self.size, bool)
        self.ends_part[[i for part, i in vocabulary.items() if part.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single words.

        The last id of each part of a word is marked in the vocabulary, so words whose
        number of parts is plain are encoded as one text and cut apart afterwards.
        """
        parts = [_parts(w) for w in words] if self.ends_part.any() else [0] * len(words)
        plain = [w for w, n in zip(words, parts) if n]
        others = [w for w, n in zip(words, parts) if not n]
        found = dict(zip(others, self._encode(others)))
        if plain:
            ids = self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids
            ids = np.array(ids, "<u4")
            last = np.flatnonzero(self.ends_part[ids])[np.cumsum([n for n in parts if n]) - 1]
            ends, packed = (4 * last + 4).tolist(), ids.tobytes()
            found.update((w, packed[a:b]) for w, a, b in zip(plain, [0, *ends], ends))
        return found

    def by_word(self, texts: list[bytes | None]) -> list[list[bytes]]:
        """Packed ids of every word of each text."""
        # case makes no difference, but for the names of special tokens
        cut = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        if len(self._known) > MOST_WORDS:
            self._known.clear()
        known = self._known
        new = list(set().union(*cut).difference(known))
        found = self._encode_words([w.decode() for w in new])
        known.update((w, found[w.decode()]) for w in new)
        return [list(map(known.__getitem__, words)) for words in cut]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Packed ids of each UTF-8 text; a null has none."""
        if self._splits:
            return [b"".join(words) for words in self.by_word(texts)]
        return self._encode([(t or b"").decode() for t in texts])


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as bytes."""
    return column.cast(pa.binary()).to_pylist()


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def token_counts(docs: DataFrame, text: Column, keep: list[Column], path: str) -> DataFrame:
    """Columns ``keep`` and ``n_tokens``, the number of subwords of ``text``."""
    source = docs.select(*keep, text.alias("_text"))
    fields = source.schema.fields[:-1]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "n_tokens bigint"])
    names = [*(f.name for f in fields), "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            ids = encoder(path).encode(utf8(batch.column("_text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(x) // 4 for x in ids], pa.int64())], names=names)

    return source.mapInArrow(run, schema)
