"""Subword encoding through a minimal acyclic transducer of frequent words, and decoding.

The words that occur most often in the corpus are compiled, with their ids, into
an automaton whose words share prefixes and suffixes. Each arc carries a number;
the numbers along a word's path add up to the word's place in the lexicon, where
its ids are. The automaton is one file that Spark hands to every executor and
that all tasks map into memory. Words outside it are merged exactly.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import Pool, blocks, distinct_words, gather, tokenizer_file, word_subwords
from terrapanel.session import run_folder

LEXICON_WORDS = 50_000
LONGEST_WORD = 64


def compile_lexicon(words: Iterable[bytes], ids: Iterable[bytes]) -> dict[str, np.ndarray]:
    """The automaton of sorted distinct words as arrays; ``ids`` holds each word's ids as 32-bit numbers."""
    register: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    spelled = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = register.setdefault((final, tuple(arcs)), len(register))
            path[-1][1].append((spelled[len(path) - 1], state))

    for word in words:
        shared = len(os.path.commonprefix([spelled, word]))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        spelled = word
    close(0)
    register[("root", path[0][0], tuple(path[0][1]))] = len(register)

    reached, keys, targets, outputs, finals = [], [], [], [], []
    for state, (*_, final, arcs) in enumerate(register):
        passed = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(passed)
            passed += reached[target]
        reached.append(passed)
        finals.append(final)
    ids = list(ids)
    return {
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int32),
        "outputs": np.array(outputs, np.int32),
        "finals": np.array(finals, np.uint8),
        "ids": np.frombuffer(b"".join(ids), np.uint32),
        "ends": np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int64),
    }


def save_lexicon(arrays: dict[str, np.ndarray], path: str) -> None:
    batch = pa.record_batch({k: pa.array([v], pa.list_(pa.from_numpy_dtype(v.dtype))) for k, v in arrays.items()})
    with pa.OSFile(path, "wb") as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)


class Lexicon:
    """A lexicon file mapped into memory."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.arrays = {k: batch.column(k).flatten().to_numpy() for k in batch.schema.names}

    def places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Each word's place in the lexicon, or -1, following all words through the automaton at once."""
        keys, targets, outputs, finals = (self.arrays[k] for k in ("keys", "targets", "outputs", "finals"))
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        place = np.full(len(words), -1, np.int64)
        word = np.arange(len(words))
        state = np.full(len(words), len(finals) - 1)
        total = np.zeros(len(words), np.int64)
        at, end = offsets[:-1], offsets[1:]
        while len(word):
            ended = at == end
            known = ended & (finals[state] == 1)
            place[word[known]] = total[known]
            word, state, total, at, end = (x[~ended] for x in (word, state, total, at, end))
            if not len(word) or not len(keys):
                break
            key = state.astype(np.int64) << 8 | data[at]
            arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[arc] == key
            arc = arc[found]
            word, total, at, end = word[found], total[found] + outputs[arc], at[found] + 1, end[found]
            state = targets[arc]
        return place


class LexiconEncoder:
    """Encodes texts by the lexicon, and by exact merges where a word is not in it."""

    def __init__(self, tokenizer: str, lexicon: str):
        self.lexicon = Lexicon(lexicon)
        self.unseen = Pool(word_subwords(tokenizer))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        words, codes, offsets = distinct_words(pc.ascii_split_whitespace(texts))
        place = self.lexicon.places(words)
        missing = np.flatnonzero(place < 0)
        ends = self.lexicon.arrays["ends"]
        starts = np.empty(len(words), np.int64)
        lengths = np.empty(len(words), np.int64)
        known = place >= 0
        starts[known], lengths[known] = ends[place[known]], np.diff(ends)[place[known]]
        more, lengths[missing] = self.unseen(words.take(pa.array(missing)))
        starts[missing] = len(self.lexicon.arrays["ids"]) + np.cumsum(lengths[missing]) - lengths[missing]
        ids = gather(np.concatenate([self.lexicon.arrays["ids"], more]), starts[codes], lengths[codes])
        upto = np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]
        return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids.astype(np.int32)))


class Decoder:
    """Texts of id lists: the tokens' strings joined by a space, as vocabularies without a decoder give them."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(tokenizer)
        if vocabulary.decoder is not None:
            raise ValueError(f"{tokenizer} has a decoder of its own")
        self.tokens = pa.array([vocabulary.id_to_token(i) for i in range(vocabulary.get_vocab_size())], pa.string())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        first = ids.offsets[0].as_py() if len(ids) else 0
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), self.tokens.take(ids.flatten())), " ")


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> DataFrame:
    """The words (between ASCII white space) that occur most often in all texts, at most ``most``.

    The counts of counts tell how often a word must occur, so only the chosen words leave the executors. Words that
    occur as often as the first one too many are left out.
    """
    spark = docs.sparkSession
    words = docs.select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word")).groupBy("word").count()
    written = run_folder(spark, "frequent-words")
    words.filter((F.length("word") <= LONGEST_WORD) & (F.length("word") > 0) & (F.col("count") > 1)).write.parquet(written)
    words = spark.read.parquet(written)
    # One row per distinct count: a small window.
    upto = F.sum("words").over(Window.orderBy(F.desc("count")))
    least = words.groupBy("count").agg(F.count("*").alias("words")).withColumn("upto", upto).filter(F.col("upto") <= most).agg(F.min("count")).first()[0]
    return words.filter(F.col("count") >= least if least is not None else F.lit(False))


def build_lexicon(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> str:
    """Compiles the frequent words of ``docs``, hands the file to all executors and returns its name.

    The words come to the driver; ``most`` bounds them whatever the corpus size.
    An empty corpus gives an empty lexicon.
    """
    encode = word_subwords(tokenizer)
    words = sorted({row["word"].encode(): row["word"] for row in frequent_words(docs, most).collect()}.items())
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    save_lexicon(compile_lexicon((w for w, _ in words), [encode(w) for _, w in words]), path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_text(text: Column | str, tokenizer: str, lexicon: str) -> Column:
    """The ids of a text column as an array of ints; a null text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = LexiconEncoder(tokenizer, SparkFiles.get(lexicon))
        for texts in batches:
            yield pa.concat_arrays([encoder(block) for block in blocks(texts)] or [pa.array([], pa.list_(pa.int32()))])

    return encode(text)


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array of ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer)
        for lists in batches:
            yield decoder(pc.if_else(lists.is_valid(), lists, pa.scalar([], lists.type)).cast(pa.list_(pa.int32())))

    return decode(ids)


def _digests(strings: pa.Array) -> list[str]:
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1].tolist()
    data = memoryview(data) if data else memoryview(b"")
    return [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]


def round_trip(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """Encodes and decodes every text; per row ``n_tokens`` and digests of the ids and of the decoded text.

    A row for each row of ``docs``, repeated ones too. A null text is empty.
    """

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = LexiconEncoder(tokenizer, SparkFiles.get(lexicon)), Decoder(tokenizer)
        for texts in batches:
            counts, of_ids, of_texts = [], [], []
            for block in blocks(texts):
                ids = encoder(block)
                counts += pc.list_value_length(ids).to_pylist()
                spelled = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
                of_ids += _digests(pc.binary_join(spelled, " "))
                of_texts += _digests(decoder(ids))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def round_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return round_trip(docs, tokenizer, build_lexicon(docs, tokenizer))
