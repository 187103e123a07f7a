"""How many tokens each text has, without making the ids of any document.

A task splits its texts into pre-tokens, counts the pieces of each distinct
pre-token once, and joins those counts to the pre-token frequencies of every
document. The join stays inside the task: a shuffled table with one row for each
document and pre-token would be larger than the texts themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import BYTE_PARTS, PLAIN, POOL_WORDS, blocks, byte_subwords, distinct_words, tokenizer_file

CONTEXT_TOKENS = 1024

_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space between two white-space characters, or the separator that marks the cuts: such texts can't be cut at each space.
UNEVEN = rf"{_SPACE} (?:{_SPACE}|\z)|\x1f"
GENERAL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Token counts of texts, with the counts of all pre-tokens that it has met."""

    def __init__(self, path: str):
        from tokenizers import Regex, pre_tokenizers

        self.encode = byte_subwords(path)
        self.split = pre_tokenizers.Split(Regex(GENERAL_PARTS), "isolated")
        self.pieces: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        n = self.pieces.get(word)
        if n is None:
            if len(self.pieces) >= POOL_WORDS:
                self.pieces.clear()
            n = self.pieces[word] = len(self.encode(word)) // 4
        return n

    def of_text(self, text: str) -> int:
        """For texts with runs of white space or special tokens."""
        if any(s in text for s in self.encode.specials):
            return len(self.encode.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = BYTE_PARTS.findall(text) if PLAIN.fullmatch(text) else [p for p, _ in self.split.pre_tokenize_str(text)]
        return sum(n * self.of_word(part) for part, n in Counter(parts).items())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        uneven = pc.match_substring_regex(texts, UNEVEN)
        for special in self.encode.specials:
            uneven = pc.or_(uneven, pc.match_substring(texts, special))
        even = pc.if_else(uneven, "", texts)
        words, codes, offsets = distinct_words(pc.split_pattern(pc.replace_substring(even, " ", "\x1f "), "\x1f"))
        pieces = np.fromiter(map(self.of_word, words.to_pylist()), np.int64, len(words))
        document = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pairs, frequency = np.unique(document * len(words) + codes, return_counts=True)
        totals = np.bincount(pairs // len(words), frequency * pieces[pairs % len(words)], len(texts)).astype(np.int64)
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
            totals[i] = self.of_text(texts[int(i)].as_py())
        return totals


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of a text column (0 for null) under the byte-level vocabulary file ``tokenizer``."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            yield pa.array(np.concatenate([counter(block) for block in blocks(texts)] or [np.empty(0, np.int64)]))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether they are more than ``limit``.

    A null text counts as empty; repeated rows and null ids stay as they are;
    other columns of ``docs`` are not read.
    """
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_count("text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file("byte_bpe_50k.json"))
