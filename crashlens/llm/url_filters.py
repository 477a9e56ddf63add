"""Judging URLs by many wildcard rules at once.

All rules are packed into one automaton, whose states are bits: a bit is set
when the URL so far has matched a rule up to that place. Reading a byte moves
all bits on by one place (shift), keeps those whose place accepts the byte
(and), and keeps waiting ones where the rule has a wildcard. So the work for a
byte is a few operations on words of 64 bits, for all URLs of a batch together,
however many rules share these words.

Rules are read with these wildcards: ``*`` stands for any characters but ``/``,
``**`` for any characters, ``?`` for one character but ``/``. A backslash makes
the next character stand for itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import text_bytes
from crashlens.sources.tables import read_table

_SLASH = ord("/")
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, for paths with a common beginning."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{_literal(self.host)}{_literal(self.path)}**"


#: Sites and parts of sites to leave out of a corpus, or to keep although a wider rule blocks them.
SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _literal(text: str) -> str:
    return "".join("\\" + c if c in "*?\\" else c for c in text)


def _places(pattern: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place of a pattern, the bytes that lead to it and those that it waits through."""
    none, anything = np.zeros(256, bool), np.ones(256, bool)
    but_slash = anything.copy()
    but_slash[_SLASH] = False
    continued = (np.arange(256) & 0xC0) == 0x80  # later bytes of a character
    leads, waits = none, none
    at = 0
    while at < len(pattern):
        if pattern[at] == "*":
            double = pattern[at : at + 2] == "**"
            waits = waits | (anything if double else but_slash)
            at += 1 + double
            continue
        yield leads, waits
        if pattern[at] == "?":
            leads, waits = but_slash & ~continued, continued
        else:
            at += pattern[at] == "\\" and at + 1 < len(pattern)
            *before, last = pattern[at].encode()
            for byte in before:
                yield np.arange(256) == byte, none
            leads, waits = np.arange(256) == last, none
        at += 1
    yield leads, waits


class WildcardAutomaton:
    """All patterns as one set of bits; each pattern takes as many as it has characters, and one more."""

    def __init__(self, patterns: Sequence[str]) -> None:
        places = [list(_places(pattern)) for pattern in patterns]
        counts = np.array([len(p) for p in places], np.int64)
        ends = np.cumsum(counts)
        self.words = max(int(-(-counts.sum() // 64)), 1)
        self.lead, self.wait = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        bit = 0
        for leads, waits in (place for pattern in places for place in pattern):
            mask = np.uint64(1) << np.uint64(bit % 64)
            self.lead[leads, bit // 64] |= mask
            self.wait[waits, bit // 64] |= mask
            bit += 1
        self.accept = ends - 1
        self.start = self._mask(ends - counts)
        #: Matches that hold whatever follows; a URL with no other bits is decided.
        self.settled = np.bitwise_and.reduce(self.wait, axis=0) & self._mask(self.accept)

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        np.bitwise_or.at(mask, bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64))
        return mask

    def matches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each pattern, whether it matches each of ``texts`` as a whole."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        bits = np.tile(self.start, (len(lengths), 1))
        rows = np.argsort(-lengths, kind="stable")  # the longest first, so that the unread ones are a prefix
        at = 0
        while True:
            rows = rows[: np.searchsorted(-lengths[rows], -at)]
            if at % 8 == 0:
                rows = rows[(bits[rows] & ~self.settled).any(axis=1)]
            if not len(rows):
                break
            byte, now = data[offsets[rows] + at], bits[rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            bits[rows] = (moved & self.lead[byte]) | (now & self.wait[byte])
            at += 1
        for accept in self.accept.tolist():
            yield (bits[:, accept // 64] >> np.uint64(accept % 64)) & np.uint64(1) == 1


def first_match(texts: pa.Array, automaton: WildcardAutomaton) -> np.ndarray:
    """The number of the first pattern that matches each text, or -1."""
    found = np.full(len(texts), -1, np.int32)
    for number, matched in enumerate(automaton.matches(texts)):
        found[matched & (found < 0)] = number
    return found


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased in A-Z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _A_TO_Z, _A_TO_Z.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = SITE_RULES,
    otherwise: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """The verdict on each page's URL: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule decides, the first of equally long ones; without
    any, ``rule`` is null and the verdict ``otherwise``. A null URL, or one
    without ``://``, has an empty host and path. Each row is judged by itself,
    so repeated rows don't matter, and neither do other columns.
    """
    ship_package(pages.sparkSession)
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = WildcardAutomaton([rule.pattern for rule in ordered])
    names = pa.array([rule.name for rule in ordered], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ordered), otherwise], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = first_match(batch.column(3), automaton)
            rule = names.take(pa.array(found, mask=found < 0))
            verdict = verdicts.take(pa.array(np.where(found < 0, len(names), found)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], rule, verdict], ["id", "host", "path", "rule", "verdict"])

    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    # The dot lets one wildcard stand for subdomains, or for none.
    whole = parts.withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    id_type = StructType([parts.schema["id"]]).simpleString()[len("struct<") : -1]
    judged = whole.mapInArrow(judge, f"{id_type}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The URLs of all ``pages``, judged by the site rules."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
