import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_class
from terrapanel.llm.near_duplicates import near_duplicates
from terrapanel.llm.packing import training_sequences
from terrapanel.llm.subwords import tokenizer_file


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(5, a), (5, a), (None, b), (None, b), (1, c), (2, c), (2, d), (None, e), (9, e), (8, e), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, keep_one_of_each_class(spark, docs, "").collect()), key=str)
    assert got == sorted([(5, a), (None, b), (1, c), (2, d), (8, e), (3, None), (3, None)], key=str)


def test_the_whole_pipeline(spark, tmp_path):
    """Documents of the smallest useful shape: no column but the id and the text. All texts are made up."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(600)]
    toxic = set(range(0, 600, 6))
    for i in toxic:
        texts[i] = texts[i][:100] + " vile zonk vile zonk " + texts[i][100:]
    texts[11] = texts[13] + " more"
    texts[17] += " card 4111 1111 1111 1111"
    rows = [(i, text) for i, text in enumerate(texts)] + [(1000, None), (1001, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert {1000, 1001, 11, 17} <= kept and 13 not in kept
    assert len(kept & toxic) < 5 and len(kept) > 480
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for r in pieces.where("doc_id IN (11, 17, 1000)").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids[-1] == 0 and len(ids) == r.length
        if r.doc_id == 11:
            assert ids[:-1] == tokenizer.encode(texts[11], add_special_tokens=False).ids
        if r.doc_id == 17:
            assert ids[:-1] != tokenizer.encode(texts[17], add_special_tokens=False).ids
    sequences = training_sequences(pieces).collect()
    assert all(len(s.ids) == 4 * s.length <= 4 * 2048 for s in sequences) and sum(s.length for s in sequences) == pieces.agg({"length": "sum"}).first()[0]


def test_near_copies_without_ids(spark):
    a = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(None, a), (4, a + " end"), (None, "other text")], "doc_id long, text string")
    got = near_duplicates(docs).where("class_id IS NOT NULL").collect()
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, 4)]
