import hashlib
import zlib

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")

from terrapanel.llm.lexicon import Lexicon, build_lexicon, compile_lexicon, decode_ids, encode_text, round_trip, save_lexicon
from terrapanel.llm.packing import Capacities, best_fit, cut_documents, pack, pack_documents, training_sequences
from terrapanel.llm.subwords import tokenizer_file
from terrapanel.llm.token_counts import count_tokens


def library_ids(name):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return tokenizer, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(odd_documents):
    _, ids = library_ids("byte_bpe_50k.json")
    texts = sorted((r.doc_id or -1, r.text or "") for r in odd_documents.collect())
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd_documents, tokenizer_file("byte_bpe_50k.json")).collect())
    assert got == [(i, len(t.encode()), len(ids(t)), len(ids(t)) > 1024) for i, t in texts]


def test_round_trip_equals_the_library(spark, odd_documents):
    tokenizer, ids = library_ids("word_bpe_49k.json")
    path = tokenizer_file("word_bpe_49k.json")
    for most in (0, 3, 1000):
        lexicon = build_lexicon(odd_documents, path, most)
        for r in odd_documents.select("doc_id", "text").join(round_trip(odd_documents, path, lexicon), "doc_id").collect():
            want = ids(r.text)
            assert r.n_tokens == len(want)
            assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(want, skip_special_tokens=False).encode()).hexdigest()
    coded = odd_documents.select("text", encode_text("text", path, lexicon).alias("ids"))
    for r in coded.select("text", "ids", decode_ids("ids", path).alias("back")).collect():
        assert r.ids == ids(r.text) and r.back == tokenizer.decode(r.ids, skip_special_tokens=False)


def test_lexicon_finds_each_word_and_no_other(tmp_path):
    import pyarrow as pa

    words = sorted({f"{a}{b}{c}".encode() for a in ("", "un", "re") for b in ("do", "tie", "é") for c in ("", "s", "ing")})
    arrays = compile_lexicon(words, [np.uint32(i).tobytes() for i in range(len(words))])
    assert len(arrays["finals"]) < sum(map(len, words)) / 3
    save_lexicon(arrays, str(tmp_path / "lexicon"))
    asked = [w.decode() for w in words] + ["", "u", "dos ", "doings", "redoin", "ée"]
    places = Lexicon(str(tmp_path / "lexicon")).places(pa.array(asked, pa.large_string()))
    assert places.tolist() == [*range(len(words)), *[-1] * 6]


def test_packed_pieces_hold_all_ids(spark, odd_documents):
    _, ids = library_ids("word_bpe_49k.json")
    path = tokenizer_file("word_bpe_49k.json")
    docs = odd_documents.filter("doc_id != 3")
    rows = pack_documents(docs, path, Capacities(tokens=100, documents=5, attention=100**2)).collect()
    texts = {r.doc_id: ids(r.text) + [0] for r in docs.collect()}
    for doc_id, want in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(want), 100))
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(np.array(want[s : s + 100], "<u4").tobytes()) for s in range(0, len(want), 100)]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = [o + n for o, n in sorted(placed)]
        assert [0, *ends[:-1]] == [o for o, _ in sorted(placed)] and ends[-1] <= 100 and len(placed) <= 5


def test_packing_respects_every_capacity_and_wastes_little():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 2049, 20_000))[::-1]
    sequence = best_fit(lengths, Capacities())
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 2048) + 1
    short = lengths[lengths <= 1000]
    tight = best_fit(short, Capacities(documents=2, attention=1_500_000))
    assert np.bincount(tight).max() == 2 and np.bincount(tight, short.astype(float) ** 2).max() <= 1_500_000
    with pytest.raises(ValueError):
        best_fit(np.array([3000]), Capacities())


def test_groups_cover_all_rows_and_sequences_keep_order(spark, odd_documents, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    cut_documents(odd_documents, path, 50).write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    packed = pack(pieces, Capacities(tokens=50, documents=50, attention=2500), group_pieces=20)
    assert packed.count() == pieces.count()
    whole = {r.sequence_id: bytes(r.ids) for r in training_sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert pack(pieces.limit(0)).count() == 0
