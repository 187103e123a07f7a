import re

from terrapanel.llm.pseudonyms import Feistel, Pseudonyms, account_check, luhn_digit, pseudonymize_documents

KEY = b"a key made up for the tests"
#: Made-up personal values.
TEXT = (
    "Card 4539578763621486, twice 4539578763621486 or 4539-5787-6362-1486!! mail und.34@mail7.example.com. Call +1 (017) 555-7713 or (017) 555-7713, "
    "from 233.254.104.120. Born 1984-02-29, 29.02.1984, 02/29/1984; number 123-45-6789; account DE89370400440532013000."
)
#: None of these passes its check.
KEPT = "4539578763621487 version 4.0. at 999.1.1.1 on 2023-02-30 with 000-12-3456, 3.14159, hash b44e15e09fd311c3cf3163b66d5a9875 DE88370400440532013000 1.2.3"


def test_feistel_is_one_cycle_without_fixed_points():
    for size in (1, 2, 3, 10, 257, 1000):
        f = Feistel(KEY, "x", size)
        assert sorted(map(f.place, range(size))) == list(range(size))
        assert all(f.value(f.place(x)) == x and f.next(f.next(x), -1) == x for x in range(size))
        assert size == 1 or all(f.next(x) != x for x in range(size))


def test_values_change_within_their_format_and_come_back():
    new, found = Pseudonyms(KEY).replace(TEXT)
    assert [f["kind"] for f in found] == ["card"] * 3 + ["email", "phone", "phone", "address", "day", "day", "day", "person", "account"]
    assert len(new) == len(TEXT) and re.sub("[0-9]", "9", re.sub("[a-z]", "a", new)) == re.sub("[0-9]", "9", re.sub("[a-z]", "a", TEXT))
    parts = [new[f["start"] : f["end"]] for f in found]
    assert all(TEXT[f["start"] : f["end"]] != p for f, p in zip(found, parts))
    assert parts[0] == parts[1] == parts[2].replace("-", "") and luhn_digit(parts[0][:-1]) == parts[0][-1]
    assert account_check(parts[-1][:2], parts[-1][4:]) == parts[-1][2:4]
    assert parts[7] == "-".join(reversed(parts[8].split(".")))
    assert Pseudonyms(KEY, -1).replace(new)[0] == TEXT
    assert Pseudonyms(b"other").replace(TEXT)[0] != new


def test_common_forms_of_dates_and_accounts():
    # Made-up personal values.
    old = ["25/12/1990", "3/7/1990", "17/3/1990", "25-12-1990", "12-25-1990", "1.2.1990", "1990-3-7", "DE89 3704 0044 0532 0130 00", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000"]
    text = " AND 2024 ".join(old)
    new, found = Pseudonyms(KEY).replace(text)
    parts = [new[f["start"] : f["end"]] for f in found]
    assert " AND 2024 ".join(parts) == new and all(a != b for a, b in zip(old, parts, strict=True))
    assert [re.sub("[0-9]", "9", p) for p in parts] == [re.sub("[0-9]", "9", p) for p in old]
    assert parts[7].replace(" ", "") == parts[9] and account_check(parts[9][:2], parts[9][4:]) == parts[9][2:4]
    assert Pseudonyms(KEY, -1).replace(new)[0] == text
    days = [f"{d}/{m}/{y}" for y in (1990, 2024) for m in range(1, 13) for d in range(1, 29)]
    there, back = Pseudonyms(KEY), Pseudonyms(KEY, -1)
    changed = [there.replace(d)[0] for d in days]
    assert len({*changed}) == len(days) and [back.replace(d)[0] for d in changed] == days
    assert Pseudonyms(KEY).replace("31/4/1990 30-02-1990 0/7/1990 DE88 3704 0044 0532 0130 00")[1] == []
    assert [f["kind"] for f in Pseudonyms(KEY).replace("order DE12 4539578763621486 17")[1]] == ["card"]


def test_what_fails_its_check_stays(spark):
    assert Pseudonyms(KEY).replace(KEPT) == (KEPT, [])
    docs = spark.createDataFrame([(1, TEXT, "a"), (2, KEPT, "b"), (3, None, "c"), (4, "", "d"), (1, TEXT, "a"), (5, "é 🙂 " * 9000 + TEXT, None)], "doc_id long, text string, found string")
    got = sorted(pseudonymize_documents(docs, KEY).collect(), key=lambda r: r.doc_id)
    assert got[0] == got[1] and got[0].text == Pseudonyms(KEY).replace(TEXT)[0]
    assert [r.text for r in got[2:5]] == [KEPT, None, ""] and got[5].text.endswith(got[0].text)
    assert pseudonymize_documents(docs.limit(0), KEY).count() == 0
