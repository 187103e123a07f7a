"""Format-preserving pseudonyms for personal numbers, dates and mail addresses.

A value that passes its check (card and account checksums, address ranges, real
dates, ...) is read as a number within the set of all values of its format, moved
by a keyed permutation of that set, and written back in the same format. Equal
values get equal pseudonyms in every document, different ones stay different,
and no value stays as it is. Whoever holds the key can undo it.

Dates have a year of four digits, first or last. With the year last, slashes mean
month first, dots and hyphens day first, and the other order is read where that is
no date. Dates with one-digit parts or in the other order have a smaller set of
values, so their pseudonyms differ from those of the same day in a full format.
Account numbers may be printed with single spaces.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import blocks

ROUNDS = 8
KEY_SETTING = "spark.terrapanel.pseudonyms.key"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: The countries whose international bank account numbers have so many characters: where a printed number ends.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


class Feistel:
    """A keyed permutation of the numbers below any size, by a balanced Feistel network and cycle walking."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size, self.half = size, max(1, ((size - 1).bit_length() + 1) // 2)
        self.mask = (1 << self.half) - 1
        self.mixer = blake2b(f"{tweak}:{size}".encode(), key=key, digest_size=(self.half + 7) // 8)

    def _mix(self, turn: int, half: int) -> int:
        mixer = self.mixer.copy()
        mixer.update(turn.to_bytes(1) + half.to_bytes((self.half + 7) // 8))
        return int.from_bytes(mixer.digest()) & self.mask

    def _walk(self, x: int, turns: range) -> int:
        while True:
            left, right = x >> self.half, x & self.mask
            for turn in turns:
                left, right = right, left ^ self._mix(turn, right)
            x = right << self.half | left  # swapped, so that the turns in reverse undo it
            if x < self.size:
                return x

    def place(self, x: int) -> int:
        return self._walk(x, range(ROUNDS))

    def value(self, place: int) -> int:
        return self._walk(place, range(ROUNDS - 1, -1, -1))

    def next(self, x: int, step: int = 1) -> int:
        """The number ``step`` places on in the keyed order, a permutation in one cycle: no number stays."""
        return self.value((self.place(x) + step) % self.size)


def luhn_digit(payload: str) -> str:
    """The check digit of a card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def account_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


class Pseudonyms:
    """Replaces the personal values of a text. ``step`` -1 undoes ``step`` 1."""

    def __init__(self, key: bytes, step: int = 1):
        self.key, self.step = key, step
        self.known: dict[tuple[str, str], str | None] = {}
        self.calendars: dict[tuple[int, int, int], list[int]] = {}

    def number(self, x: int, size: int, kind: str) -> int:
        return Feistel(self.key, kind, size).next(x, self.step)

    def characters(self, text: str, kind: str) -> str:
        """Permutes the digits and letters of ``text`` together, each within its class; the rest stays."""
        sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in text]
        x, size = 0, 1
        for c, s in zip(text, sets):
            x, size = x * len(s) + s.index(c), size * len(s)
        x = self.number(x, size, f"{kind}:{'/'.join(str(len(s)) if len(s) > 1 else s for s in sets)}") if size > 1 else x
        out = []
        for s in reversed(sets):
            x, digit = divmod(x, len(s))
            out.append(s[digit])
        return "".join(reversed(out))

    def digits(self, text: str, kind: str, change: Callable[[str], str] | None = None) -> str:
        """Changes the digits of ``text`` and leaves what stands between them."""
        old = re.sub("[^0-9]", "", text)
        new = iter(change(old) if change else self.characters(old, kind))
        return re.sub("[0-9]", lambda _: next(new), text)

    def email(self, m: re.Match) -> str | None:
        name, _, host = m[0].rpartition("@")
        return f"{self.characters(name, 'email')}@{host}"

    def card(self, m: re.Match) -> str | None:
        digits = re.sub("[^0-9]", "", m[0])
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        return self.digits(m[0], "card", lambda d: (p := self.characters(d[:-1], "card")) + luhn_digit(p))

    def account(self, m: re.Match) -> str | None:
        whole = m[0].replace(" ", "")
        country, check, account = whole[:2], whole[2:4], whole[4:]
        if account_check(country, account) != check:
            return None
        account = self.characters(account, "account")
        new = iter(country + account_check(country, account) + account)
        return "".join(c if c == " " else next(new) for c in m[0])

    def address(self, m: re.Match) -> str | None:
        parts = m[0].split(".")
        if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
            return None
        spans = [((0, 10), (10, 90), (100, 156))[len(p) - 1] for p in parts]
        x, size = 0, 1
        for p, (first, n) in zip(parts, spans):
            x, size = x * n + int(p) - first, size * n
        x, out = self.number(x, size, f"address:{[len(p) for p in parts]}"), []
        for first, n in reversed(spans):
            x, part = divmod(x, n)
            out.append(str(first + part))
        return ".".join(reversed(out))

    def phone(self, m: re.Match) -> str | None:
        prefix = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]|", m[0])[0]
        rest = m[0][len(prefix) :]
        return prefix + self.digits(rest, "phone") if 7 <= len(re.sub("[^0-9]", "", rest)) <= 14 else None

    def person(self, m: re.Match) -> str | None:
        """Social security numbers: no area 000, 666 or from 900, no group 00, no serial 0000."""
        area, group, serial = (int(p) for p in m[0].split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        x = self.number(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "person")
        x, serial = divmod(x, 9999)
        area, group = divmod(x, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def calendar(self, last_month: int, first_day: int, last_day: int) -> list[int]:
        """All dates up to this month of their year and between these days of their month, in order."""
        key = (last_month, first_day, last_day)
        if key not in self.calendars:
            dates = ((x, date.fromordinal(x)) for x in range(FIRST_DAY, LAST_DAY + 1))
            self.calendars[key] = [x for x, d in dates if d.month <= last_month and first_day <= d.day <= last_day]
        return self.calendars[key]

    def day(self, m: re.Match) -> str | None:
        """Each part keeps its length. A date in the less usual order has a day after the 12th and keeps one, so that it is read alike again."""
        parts = re.split("[-./]", m[0])
        year, month, day = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if "/" in m[0] else (2, 1, 0)
        swapped = year == 2 and int(parts[month]) > 12
        if swapped:
            month, day = day, month
        try:
            old = date(*(int(parts[i]) for i in (year, month, day))).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= old <= LAST_DAY:
            return None
        dates = self.calendar(9 if len(parts[month]) == 1 else 12, 13 if swapped else 1, 9 if len(parts[day]) == 1 else 31)
        new = date.fromordinal(dates[self.number(bisect_left(dates, old), len(dates), "day")])
        for i, x in ((year, new.year), (month, new.month), (day, new.day)):
            parts[i] = f"{x:0{len(parts[i])}d}"
        return m[0][len(parts[0])].join(parts)

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with pseudonyms, and the ``kind``, ``start`` and ``end`` of each in it."""
        found: list[dict] = []
        out, at, length = [], 0, 0
        m = PERSONAL.search(text)
        while m:
            key = (m.lastgroup, m[0])
            if key not in self.known:
                if len(self.known) >= 100_000:
                    self.known.clear()
                self.known[key] = getattr(self, m.lastgroup)(m)
            if (new := self.known[key]) is not None:
                length += m.start() - at
                found.append({"kind": m.lastgroup, "start": length, "end": length + len(new)})
                out += [text[at : m.start()], new]
                at, length = m.end(), length + len(new)
            # What only looks like a spaced account number may hold other values.
            m = PERSONAL.search(text, m.start() + 4 if new is None and m.lastgroup == "account" and " " in m[0] else m.end())
        return "".join([*out, text[at:]]), found


PRINTED_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\ ?[A-Z0-9]){{{n - 4}}}\b" for n, countries in ACCOUNT_LENGTHS.items())
#: Candidates; each kind's method checks them.
PERSONAL = re.compile(
    r"""(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
    |(?P<account>\b(?=[A-Z]{2}[0-9]{2})(?:"""
    + PRINTED_ACCOUNT
    + r"""|[A-Z0-9]{15,34})\b)
    |(?P<day>(?<![\w./-])(?:[0-9]{4}(?P<s>[-./])[0-9]{1,2}(?P=s)[0-9]{1,2}|[0-9]{1,2}(?P<t>[-./])[0-9]{1,2}(?P=t)[0-9]{4})(?![\w/-]))
    |(?P<address>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))
    |(?P<person>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
    |(?P<card>(?<![\w.+])(?:[0-9]{13,19}|[0-9]{4}(?P<u>[\ -])[0-9]{4}(?P=u)[0-9]{4}(?P=u)[0-9]{1,7}|[0-9]{4}(?P<v>[\ -])[0-9]{6}(?P=v)[0-9]{5})(?!\w))
    |(?P<phone>(?<![\w+])(?:\+[0-9]{1,3}[\ .-]?(?:\([0-9]{1,5}\)[\ .-]?)?[0-9]{2,5}(?:[\ .-]?[0-9]{2,5}){1,4}|\([0-9]{3}\)[\ .-]?[0-9]{3}[\ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?!\w))""",
    re.VERBOSE,
)
#: Every text with a candidate matches this.
HINT = r"@[A-Za-z0-9]|[0-9][0-9./ ()-]{5,}[0-9]|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11}"


def pseudonymize(text: Column | str, key: bytes, step: int = 1) -> Column:
    """The text with pseudonyms and where they are: a struct of ``text`` and ``found``. Null stays null."""
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("struct<text:string,found:array<struct<kind:string,start:long,end:long>>>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pseudonyms = Pseudonyms(key, step)
        for texts in batches:
            new: list[str] = []
            found: list[list[dict]] = []
            for block in blocks(texts):
                for old, hinted in zip(block.to_pylist(), pc.match_substring_regex(block, HINT).to_pylist()):
                    text, spans = pseudonyms.replace(old) if hinted else (old, [])
                    new.append(text)
                    found.append(spans)
            whole = pc.if_else(texts.is_valid(), pa.array(new, pa.string()), pa.scalar(None, pa.string()))
            yield pa.StructArray.from_arrays([whole, pa.array(found, found_type)], ["text", "found"])

    return replace(text)


def run_key(spark: SparkSession) -> bytes:
    """The key in the session's settings; without one, a new key, so that values stay linked within the run only."""
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()[:64]


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``found`` for where they are (replacing a column of that name).

    All other columns, null texts and repeated rows stay as they are.
    """
    changed = docs.withColumn("found", pseudonymize("text", key))
    return changed.withColumn("text", F.col("found.text")).withColumn("found", F.col("found.found"))


def pseudonymized_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudonymize_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), run_key(spark))
