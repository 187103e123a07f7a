import re

from terrapanel.llm.secret_scan import document_secrets_table, findings_by_path, scan_unseen, secret_digests

#: Made-up credentials.
TEXTS = [
    None, "", "nothing here", "password = 'hunter2hunter2' and PASSWD:short", "token=secret=abcdefgh", "token=token:abcdefghij",
    "é🙂 AKIAABCDEFGHIJKL x AKIASHORT", "a" * 40 + " " + "0123456789abcdef" * 2 + "g" + "f" * 31, "Api_Key: 0123456789abcdef0123456789abcdef", "apikey\n=x", "password = 'hunter2hunter2' and PASSWD:short",
]


def base(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate([
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return ",".join(x for *_, x in sorted(found))


def test_findings_reach_every_path_and_known_blobs_are_skipped(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    ledger = spark.createDataFrame(scan_unseen(docs).collect(), scan_unseen(docs).schema)
    assert ledger.count() == len({t or "" for t in TEXTS})
    got = secret_digests(findings_by_path(docs, ledger, "doc_id")).collect()
    assert {r.doc_id: r.spans for r in got} == {i: base(t) for i, t in enumerate(TEXTS)}
    assert all(r.n_assign + r.n_access + r.n_hex == len(r.spans.split(",")) * bool(r.spans) for r in got)
    more = docs.unionByName(spark.createDataFrame([(99, "token: newnewnew", "")], docs.schema))
    assert scan_unseen(more, ledger).count() == 1
    assert scan_unseen(more, ledger, rules="2").count() == ledger.count() + 1


def test_a_lasting_ledger_grows_by_new_contents_only(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    for n in (4, 7, 7):
        docs = spark.createDataFrame([*enumerate(TEXTS[:n])], "doc_id long, text string")
        docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        got = document_secrets_table(spark, str(tmp_path), ledger).collect()
        assert {r.doc_id: r.spans for r in got} == {i: base(t) for i, t in enumerate(TEXTS[:n])}
        assert spark.read.parquet(ledger).count() == len({t or "" for t in TEXTS[:n]})
