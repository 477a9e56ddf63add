"""Pseudonyms for personal data that keep each value's format.

Personal values are found by pattern and validated: card numbers by their check
digit, account numbers by their remainder, dates by the calendar, network
addresses by their range. A valid value is numbered within all values of its
format, the number is permuted by a keyed Feistel network, and the result is
written in the same format. Equal values therefore get equal pseudonyms in all
documents, different values get different ones, and no value keeps itself.
Numbers that fail validation are not personal data and stay as they are.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shipping import ship_package
from crashlens.schema import free_name
from crashlens.sources.tables import read_table

FEISTEL_ROUNDS = 8
KEY_SETTING = "spark.crashlens.pseudonymKey"

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

#: Country codes of two digits. 1 and 7 stand alone, and all others have three.
_TWO_DIGIT_COUNTRIES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 "
    "90 91 92 93 94 95 98".split()
)

#: Values that can follow a phone number after a space and are not part of it.
_NEXT_VALUE = "|".join(
    (
        r"(?:19|20)\d\d[-/.]\d\d?[-/.]\d\d?(?!\d)|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d(?!\d)",
        r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)|\d{3}-\d\d-\d{4}(?!\d)",
        r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d|\d{4}[ -]\d{6}[ -]\d{4}",
        r"(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])",
    )
)
#: A country code and 8 to 15 digits in all, in groups of any size.
_INTERNATIONAL = (
    r"(?<![\w+])\+(?!0\.)\d(?:\)?[ ./-]?\(?\d){7}"
    rf"(?:\d|(?:\)?[ ./-](?!{_NEXT_VALUE})\(?|[()])\d){{0,7}}(?!\d|[eE][+-]?\d)"
)

#: The personal values looked for. Each name has a function below that validates and replaces a match.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)[A-Za-z0-9_+/=-]{8,}",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\d.:/-])(?:\d{4}(?P<y>[-/.])\d{1,2}(?P=y)\d{1,2}|\d{1,2}(?P<d>[-/.])\d{1,2}(?P=d)\d{4})(?![\d:/-]|\.\d)",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?P<c>[ -])\d{4}(?P=c)\d{4}(?P=c)\d{1,7}|\d{4}(?P<a>[ -])\d{6}(?P=a)\d{4,5})(?![\d-])",
    "phone": r"(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])|" + _INTERNATIONAL,
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in PATTERNS.items()))


class FeistelPermutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _round(self, label: str, turn: int, half: int, modulus: int) -> int:
        digest = hashlib.blake2b(f"{label}/{turn}/{half}".encode(), key=self.key, digest_size=64).digest()
        return int.from_bytes(digest, "big") % modulus

    def _walk(self, label: str, value: int, size: int, forward: bool) -> int:
        side = isqrt(size - 1) + 1
        turns = range(FEISTEL_ROUNDS) if forward else range(FEISTEL_ROUNDS - 1, -1, -1)
        sign = 1 if forward else -1
        while True:  # the network permutes side * side numbers; numbers beyond size are permuted again
            halves = list(divmod(value, side))
            for turn in turns:
                halves[turn % 2] = (halves[turn % 2] + sign * self._round(label, turn, halves[1 - turn % 2], side)) % side
            value = halves[0] * side + halves[1]
            if value < size:
                return value

    def __call__(self, label: str, value: int, size: int) -> int:
        """The number that stands for ``value``, another one below ``size`` unless size is 1.

        Moving by a fixed step between a permutation and its inverse leaves
        no number in place.
        """
        if size < 2:
            return value
        step = 1 + self._round(label, -1, 0, size - 1)
        return self._walk(label, (self._walk(label, value, size, True) + step) % size, size, False)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _account_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


class Pseudonymizer:
    """Replaces every valid personal value of a text."""

    def __init__(self, key: bytes) -> None:
        self.permute = FeistelPermutation(key)
        self.replace = lru_cache(100_000)(self._replace)

    def __call__(self, text: str) -> str:
        return _ANY.sub(self._match, text)

    def _match(self, match: re.Match) -> str:
        return self.replace(next(name for name in PATTERNS if match[name] is not None), match[0])

    def _replace(self, kind: str, value: str) -> str:
        function: Callable[[str], str] = getattr(self, f"_{kind}")
        return function(value)

    def _characters(self, label: str, value: str) -> str:
        """Permute letters and digits, each within its kind; other characters stay."""
        letters = 6 if all(c in string.hexdigits for c in value) else 26
        kinds = (string.digits, string.ascii_lowercase[:letters], string.ascii_uppercase[:letters])
        alphabets = [next((a for a in kinds if c in a), "") for c in value]
        number, size = 0, 1
        for char, alphabet in zip(value, alphabets):
            if alphabet:
                number, size = number * len(alphabet) + alphabet.index(char), size * len(alphabet)
        shape = f"{letters}/" + "".join(a[:1] or c for c, a in zip(value, alphabets))
        number, out = self.permute(f"{label}/{shape}", number, size), []
        for char, alphabet in zip(reversed(value), reversed(alphabets)):
            if alphabet:
                number, at = divmod(number, len(alphabet))
                char = alphabet[at]
            out.append(char)
        return "".join(reversed(out))

    def _digits(self, label: str, value: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute the digits of a value among those for which ``valid`` holds; separators stay."""
        digits = "".join(c for c in value if c.isdigit())
        new = digits
        while True:
            new = f"{self.permute(f'{label}/{len(digits)}', int(new), 10 ** len(digits)):0{len(digits)}d}"
            if valid(new):
                break
        fresh = iter(new)
        return "".join(next(fresh) if c.isdigit() else c for c in value)

    def _email(self, value: str) -> str:
        name, _, host = value.rpartition("@")
        domain, _, top = host.rpartition(".")
        return f"{self._characters('email', f'{name}@{domain}')}.{top}"

    def _secret(self, value: str) -> str:
        at = re.search(r"[A-Za-z0-9_+/=-]{8,}$", value).start()
        return value[:at] + self._characters("secret", value[at:])

    def _account(self, value: str) -> str:
        plain = value.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _account_remainder(plain) != 1:
            return value
        body = self._characters("account", plain[4:])
        check = 98 - _account_remainder(f"{plain[:2]}00{body}")
        fresh = iter(f"{plain[:2]}{check:02d}{body}")
        return "".join(c if c == " " else next(fresh) for c in value)

    def _date(self, value: str) -> str:
        mark = next(c for c in value if not c.isdigit())
        parts = value.split(mark)
        year_first = len(parts[0]) == 4
        year, second, third = (parts if year_first else (parts[2], parts[1], parts[0]))
        # Day before month unless only the other order is a date.
        for month_at, (month, day) in enumerate(((second, third), (third, second))):
            try:
                number = datetime.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
            except ValueError:
                continue
            if not 0 <= number < _DAYS or (year_first and month_at):
                break
            while True:
                number = self.permute("date", number, _DAYS)
                new = datetime.date.fromordinal(number + _FIRST_DAY)
                # If a date can be read in one order of day and month only, so can its pseudonym. This
                # holds however the date is written, so that all ways of writing it stay linked.
                if (new.day > 12) == (int(day) > 12):
                    break
            width = 2 if all(len(p) != 1 for p in (month, day)) else 1
            fields = [f"{new.month:0{width}d}", f"{new.day:0{width}d}"]
            if year_first:
                return mark.join([f"{new.year:04d}", *fields])
            return mark.join([*(fields if month_at else reversed(fields)), f"{new.year:04d}"])
        return value

    def _address(self, value: str) -> str:
        if any(int(part) > 255 or (part[0] == "0" and part != "0") for part in value.split(".")):
            return value
        shape = [len(part) for part in value.split(".")]
        sizes = [{1: 10, 2: 90, 3: 156}[n] for n in shape]
        firsts = [{1: 0, 2: 10, 3: 100}[n] for n in shape]
        number, total = 0, 1
        for part, size, first in zip(value.split("."), sizes, firsts):
            number, total = number * size + int(part) - first, total * size
        number, out = self.permute(f"address/{shape}", number, total), []
        for size, first in zip(reversed(sizes), reversed(firsts)):
            number, part = divmod(number, size)
            out.append(str(part + first))
        return ".".join(reversed(out))

    def _social(self, value: str) -> str:
        def valid(d: str) -> bool:
            return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

        return self._digits("social", value, valid) if valid(value.replace("-", "")) else value

    def _card(self, value: str) -> str:
        digits = "".join(c for c in value if c.isdigit())
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return value
        body = self._digits("card", digits[:-1], lambda d: len(set(d)) > 1)
        fresh = iter(body + luhn_digit(body))
        return "".join(next(fresh) if c.isdigit() else c for c in value)

    def _phone(self, value: str) -> str:
        """Permute the number within its country, whatever the spaces; a trunk zero in brackets stays."""
        at = 0
        if value[0] == "+":
            digits = "".join(c for c in value if c.isdigit())
            length = 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_COUNTRIES else 3
            at = re.match(rf"\+(?:\D*\d){{{length}}}", value).end()
        trunk = value.find("(0)", at)
        if trunk < 0:
            return value[:at] + self._digits("phone", value[at:])
        new = self._digits("phone", value[at:trunk] + value[trunk + 3 :])
        return value[:at] + new[: trunk - at] + "(0)" + new[trunk - at :]


def pseudonymize(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace the personal values in ``text_column``; all columns, names and row counts stay.

    Null and empty texts stay as they are. The same key gives the same
    pseudonyms in every run. Texts are handled one by one, so repeated rows,
    very long texts and empty tables need no special care.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_column)
    names = [f"c{i}" for i in range(len(docs.columns))]  # tells columns apart whatever their names are
    plain = docs.toDF(*names)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from crashlens.llm.pseudonyms import Pseudonymizer

        pseudonymizer = Pseudonymizer(key)
        for batch in batches:
            texts = batch.column(at)
            # Every pattern needs an @, an assignment or several digits.
            likely = pc.match_substring_regex(texts, r"@|[0-9][0-9 .:/()-]{0,3}[0-9]|[=:]").fill_null(False)
            changed = pc.filter(texts, likely).to_pylist()
            new = pc.replace_with_mask(texts, likely, pa.array(map(pseudonymizer, changed), texts.type))
            columns = [new if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return plain.mapInArrow(replace, plain.schema).toDF(*docs.columns)


def session_key(spark: SparkSession) -> bytes:
    """The session's secret in ``spark.crashlens.pseudonymKey``, else a new random one."""
    given = spark.conf.get(KEY_SETTING, None)
    return hashlib.blake2b(given.encode(), digest_size=32).digest() if given else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` with personal values replaced, and whether a text was changed."""
    docs = read_table(spark, sf_dir, "documents")
    before, changed = free_name(docs, "text_before"), free_name(docs, "changed")
    after = pseudonymize(docs.withColumn(before, F.xxhash64("text")), session_key(spark))
    return after.withColumn(changed, F.xxhash64("text") != F.col(before)).drop(before)
