"""Subword encoding of Arrow text columns, one encoding per distinct word.

Byte pair encoding never merges across white space, so a text's ids are the ids
of its words in a row, and a word's ids are those of its parts (letters, digits,
punctuation). A task therefore encodes each distinct part once and puts words and
documents together from a flat pool of ids with numpy. Words outside plain Latin
text, and words holding special-token strings, go to the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Words or parts whose ids a task remembers at once; their memory stays with a worker, so this bounds it to some tens of MB.
POOL_WORDS = 200_000

#: Characters whose Unicode classes are settled, so that a plain regular expression splits them as the tokenizer does.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-įı-ɏ"
NUMBERS = "0-9²³¹¼-¾"
SPACES = r" \t\n\v\f\r"
#: Without the two letters (Ⱥ, Ⱦ) whose lower case lies outside this range.
_PLAIN = r"\t-\r -~¡-įı-ȹȻ-Ƚȿ-ɏ–—‘’“”…€"
PLAIN = re.compile(f"[{_PLAIN}]*")
ODD = rf"[^{_PLAIN}]|<\|"
WORD_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
BYTE_PARTS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Subwords:
    """Ids of single words, exactly as the tokenizer at ``path`` gives them inside a text."""

    def __init__(self, path: str, parts: re.Pattern, lower: bool):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.parts, self.lower = self.tokenizer.model, parts, lower
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = [c for c in map(chr, range(0x2100)) if PLAIN.fullmatch(c)]
        self.alphabet = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in plain}
        self.known: dict[str, bytes] = {}

    def __call__(self, word: str) -> bytes:
        """The ids as 32-bit numbers after each other."""
        if not PLAIN.fullmatch(word) or "<|" in word:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        known = self.known
        return b"".join([known.get(part) or self.remember(part) for part in self.parts.findall(word.lower() if self.lower else word)])

    def remember(self, part: str) -> bytes:
        if len(self.known) >= POOL_WORDS:
            self.known.clear()
        ids = self.known[part] = self.merge(part)
        return ids

    def merge(self, part: str) -> bytes:
        """The ids of a single part of a plain word."""
        return array("I", [t.id for t in self.model.tokenize(part.translate(self.alphabet))]).tobytes()


def word_subwords(path: str) -> Subwords:
    """For vocabularies of lower-cased words that drop white space."""
    return Subwords(path, WORD_PARTS, lower=True)


def byte_subwords(path: str) -> Subwords:
    """For byte-level vocabularies that keep white space, a single space going with the word after it."""
    return Subwords(path, BYTE_PARTS, lower=False)


class Pool:
    """The ids of all parts of words that a task has met, one after the other; a part is a row number of the pool."""

    def __init__(self, subwords: Subwords):
        self.subwords = subwords
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def rows(self, parts: list[str], encode: Callable[[str], bytes]) -> np.ndarray:
        row = self.row
        for part in parts:
            if part not in row:
                row[part] = len(row)
                self.ids.frombytes(encode(part))
                self.ends.append(len(self.ids))
        return np.fromiter(map(row.__getitem__, parts), np.int64, len(parts))

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words after each other, and how many each word has."""
        if len(self.row) >= POOL_WORDS:
            self.clear()
        odd = pc.match_substring_regex(words, ODD)
        plain = pc.if_else(odd, "", words)
        marked = pc.replace_substring_regex(pc.utf8_lower(plain) if self.subwords.lower else plain, self.subwords.parts.pattern, "\x1f\\0")
        parts, codes, offsets = distinct_words(pc.split_pattern(pc.ascii_ltrim(marked, "\x1f"), "\x1f"))
        rows = self.rows(parts.to_pylist(), self.subwords.merge)[codes]
        rows[offsets[:-1][odd.to_numpy(zero_copy_only=False)]] = self.rows(words.filter(odd).to_pylist(), self.subwords)
        ends = np.frombuffer(self.ends, np.int64)
        lengths = ends[rows + 1] - ends[rows]
        ids = gather(np.frombuffer(self.ids, np.uint32) if self.ids else np.empty(0, np.uint32), ends[rows], lengths)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets])


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[s : s + n]`` for every start and length, concatenated."""
    before = np.cumsum(lengths) - lengths
    return pool[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a text column of about ``most`` bytes each (one text at least), nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right"))
        yield texts.slice(at, max(1, upto - at))
        at = max(at + 1, upto)


def distinct_words(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Of a column of word lists: the distinct words, each occurrence's number among them, and the lists' offsets."""
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(), offsets - offsets[0]


def encode_block(texts: pa.Array, pool: Pool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block after each other, and the offsets of the texts in them."""
    words, codes, offsets = distinct_words(pc.ascii_split_whitespace(texts))
    ids, lengths = pool(words)
    starts = np.cumsum(lengths) - lengths
    return gather(ids, starts[codes], lengths[codes]), np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Lets tasks hand over about ``most`` bytes of texts at once, whatever their number, unless the session has its own limit.

    Both sides of a task hold a whole batch, and long texts make batches of the usual number of rows large.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(most))
