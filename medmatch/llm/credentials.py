"""Find credentials in text: by their form, and by the entropy of what looks like random characters.

Everything is a column expression over one text, so a scan has no shuffle and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Form(NamedTuple):
    """Matches of a pattern; those whose ``group`` is shorter than ``least`` don't count."""

    kind: str
    pattern: str
    group: int
    least: int


#: An assignment to a telling name, an access key id, and a run of hexadecimal digits.  The last two patterns demand
#: the length themselves: a shorter match could not hide a longer one.
FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Form("hex", r"[0-9a-f]{16,}", 0, 16),
)


class CharacterClass(NamedTuple):
    """Strings of an alphabet (``pattern``: one character of it) are suspect from ``bits`` of entropy a character."""

    kind: str
    alphabet: str
    pattern: str
    bits: float


WINDOW = 20
#: Values that are folded into one array at a time.
BLOCK = 256
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdefABCDEF", "[0-9a-fA-F]", 3.0),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", "[A-Za-z0-9+/_=-]", 3.75),
)
#: Harmless strings: UUIDs, plain numbers, and words joined by signs, as in paths and long compounds.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9+=_/-]+$",
    r"^[+/_=-]*[A-Z]?[a-z]+[0-9]{0,4}([+/_=-]+([A-Z]?[a-z]+[0-9]{0,4}|[0-9]{1,4}))*[+/_=-]*$",
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add``, an associative function of whole numbers from 0 on, makes of each value and all before it.

    Appending to an array copies it, so values are taken in blocks: a text may hold 100,000 matches.
    """

    def fold(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))

    def join(blocks: Column) -> Column:
        before = fold(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add)), F.lit(0))
        return _with(before, lambda before: F.flatten(F.transform(blocks, lambda b, i: F.slice(fold(b, before[i]), 2, BLOCK))))

    return F.when(F.size(values) > 0, _with(blocks, join)).otherwise(F.array().cast("array<int>"))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of ``start, stop, size`` of each leftmost match, in code points; size is that of the group."""
    lengths = lambda strings, name: F.transform(strings, F.length).alias(name)
    found = F.arrays_zip(
        lengths(F.split(text, pattern, -1), "gap"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), "length"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), "size"),
    )

    def place(found: Column) -> Column:
        span = lambda stop, x: F.struct((stop - x["length"]).alias("start"), stop.alias("stop"), x["size"].alias("size"))
        steps = F.transform(found, lambda x: x["gap"] + x["length"])
        stops = _with(steps, lambda steps: _running(steps, lambda a, b: a + b))
        return _with(stops, lambda stops: F.transform(found, lambda x, i: span(stops[i], x)))

    # The last gap has no match after it.
    spans = _with(F.filter(found, lambda x: x["length"].isNotNull()), place)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start: int, stop: int, size: int>>"))


def highest_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` consecutive characters of a string.

    The count of each character is kept while the window slides: a step changes two counts, and the sum of
    n * log2(n) by their share.  A string shorter than the window has no entropy (null).
    """
    share = F.lit([n * math.log2(n) if n else 0.0 for n in range(window + 1)])

    def slide(codes: Column) -> Callable[[Column, Column], Column]:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = codes[i], F.when(i >= window, codes[i - window]).otherwise(-1)
            left = F.transform(state["counts"], lambda n, c: n - (c == leaves).cast("int"))
            counts = F.transform(left, lambda n, c: n + (c == enters).cast("int"))
            gone = F.when(i >= window, share[state["counts"][codes[F.greatest(i - window, F.lit(0))]]] - share[state["counts"][codes[F.greatest(i - window, F.lit(0))]] - 1]).otherwise(0.0)
            n = state["counts"][enters] - (enters == leaves).cast("int")
            total = state["total"] - gone + share[n + 1] - share[n]
            least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        return step

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c))
    fold = lambda codes: F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, slide(codes), lambda s: math.log2(window) - s["least"] / window)
    return F.when(F.length(string) >= window, _with(codes, fold))


def find_secrets(text: Column) -> Column:
    """All findings in a whole text: an array of ``start, place, kind, stop`` in order, offsets in code points.

    They are the stated forms, and strings of one character class with a window of high entropy, unless the
    allow-list knows them or a stated form covers them.  A null or empty text has none; a very long one is searched
    whole, in time that hardly grows faster than its length.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(place: int, kind: str, matches: Column) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), m["stop"].alias("stop")))

    def is_random(kind: CharacterClass) -> Callable[[Column], Column]:
        allowed = lambda string: reduce(or_, (string.rlike(p) for p in ALLOWED))
        return lambda m: _with(
            F.substring(text, m["start"] + 1, m["stop"] - m["start"]), lambda s: ~allowed(s) & (highest_entropy(s, kind.alphabet) >= kind.bits)
        )

    def long_enough(form: Form) -> Callable[[Column], Column]:
        return lambda m: m["size"] >= form.least

    stated = F.concat(*(spans(i, f.kind, F.filter(_matches(text, f.pattern, f.group), long_enough(f))) for i, f in enumerate(FORMS)))
    random = F.concat(*(
        spans(len(FORMS) + i, c.kind, F.filter(_matches(text, f"{c.pattern}{{{WINDOW},}}"), is_random(c))) for i, c in enumerate(CLASSES)
    ))

    def uncovered(spans: Column) -> Column:
        """The stated spans, and the random ones that reach beyond every stated span that starts no later."""
        is_stated = lambda s: s["place"] < len(FORMS)
        stops = F.transform(spans, lambda s: F.when(is_stated(s), s["stop"]).otherwise(0))
        reach = _with(stops, lambda stops: _running(stops, lambda a, b: F.greatest(a, b)))
        return _with(reach, lambda reach: F.filter(spans, lambda s, i: is_stated(s) | (reach[i] < s["stop"])))

    return _with(F.array_sort(F.concat(stated, random)), uncovered)
