"""Secrets in texts: known forms and strings of high entropy, with SQL functions alone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An assigned credential. Its second group is the value, of 6 characters or more.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6

# Access key ids of 20 characters or more, and lower-case hexadecimal runs of 24 or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"

KINDS = ("assign", "access", "hex", "entropy")

UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"

# Strings that the entropy scan looks at, in the first group, and the window that slides over them. UUIDs are no secrets and part such strings.
CANDIDATE = rf"{UUID}|((?:(?!{UUID})[A-Za-z0-9+/_=-]){{20,}})"
WINDOW = 20

# Windows of a long string are cut from blocks of so many, as finding a character takes longer the farther in it is.
BLOCK = 1000

# Character classes: which windows belong to one, and the least bits a character
# in them. Random strings of 20 have about 3.4 bits of 16 symbols, 3.8 of 36 and
# 4.1 of 64. A window may lack digits, but the whole stretch of windows may not.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9A-F]+|[0-9a-f]+)$", 2.6),
    (r"^(?=.*[A-Za-z])([0-9A-Z]+|[0-9a-z]+)$", 3.2),
    (r"^(?=.*[a-z])(?=.*[A-Z])", 3.5),
)

# High-entropy strings that are no secrets: placeholders with a sample word or an alphabet.
ALLOWED = (r"(?i)example|placeholder|0123456789|abcdefghij",)

# Plain words joined to the ends of a string, as in a path.
JOINED_WORDS = r"^([A-Z]?[a-z]*[/_=-])+|([/_=-][A-Z]?[a-z]*)+$"

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Where ``pattern`` matches, leaving out matches whose ``group`` is shorter than ``least``.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    lengths = F.zip_with(found(0), found(group), lambda m, g: F.struct(F.length(m).alias("match"), (F.length(g) >= least).alias("ok")))
    steps = F.zip_with(F.split(text, pattern, -1), lengths, lambda gap, m: F.struct(F.length(gap).alias("gap"), m["match"].alias("match"), m["ok"].alias("ok")))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["match"]).alias("end")))
        spans = F.when(x["ok"], F.concat(seen["spans"], span.cast(_SPANS))).otherwise(seen["spans"])
        return F.struct((start + x["match"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.filter(steps, lambda x: x["match"].isNotNull()), start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# n * log2(n) for each count n of a character in a window, in whole billionths: sums stay exact however long they are carried.
_UNIT = 10**9
_TERMS = [round(_UNIT * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)]

# Candidates consist of ASCII characters from + to z.
_FIRST, _LAST = ord("+"), ord("z")


def _window_sums(block: Column) -> Column:
    """The sum of n * log2(n) over the characters of each window of ``block``, by its start.

    Counts are carried along: one character leaves the window, one enters it.
    """
    terms = F.array(*(F.lit(x).cast("bigint") for x in _TERMS))

    def moves(places: Column) -> Column:
        """Places of characters that enter, and negative ones of those that leave before them."""
        entering = F.slice(places, WINDOW + 1, F.size(places))
        both = F.transform(entering, lambda x, i: F.array(-F.get(places, i), x))
        return F.concat(F.slice(places, 1, WINDOW), F.flatten(both))

    def move(seen: Column, x: Column) -> Column:
        place, step = F.abs(x), F.signum(x).cast("int")
        count = F.get(seen["counts"], place - 1)
        counts = F.concat(F.slice(seen["counts"], F.lit(1), place - 1), F.array(count + step), F.slice(seen["counts"], place + 1, F.lit(_LAST)))
        total = seen["total"] + F.get(terms, count + step) - F.get(terms, count)
        sums = F.when(x > 0, F.concat(seen["sums"], F.array(total))).otherwise(seen["sums"])
        return F.struct(counts.alias("counts"), total.alias("total"), sums.alias("sums"))

    start = F.struct(
        F.array_repeat(F.lit(0), _LAST - _FIRST + 1).alias("counts"), F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("sums")
    )
    places = F.transform(F.filter(F.split(block, ""), lambda c: c != ""), lambda c: F.ascii(c) - (_FIRST - 1))
    return F.aggregate(_with(places, moves), start, move, lambda seen: F.slice(seen["sums"], WINDOW, F.size(seen["sums"])))


def _random_windows(s: Column) -> Column:
    """Where in ``s`` the windows start whose entropy reaches the limit of their class."""
    # The entropy of a window is log2(WINDOW) less the WINDOWth part of its sum.
    most = lambda bits: math.floor(_UNIT * WINDOW * (math.log2(WINDOW) - bits))

    def in_class(window: Column, total: Column) -> Column:
        found = F.lit(False)
        for members, bits in CLASSES:
            found = found | ((total <= most(bits)) & window.rlike(members))
        return found

    def places(block: Column) -> Column:
        windows = F.transform(_window_sums(block), lambda total, i: F.struct(i.alias("at"), total.alias("total")))
        low = F.filter(windows, lambda w: w["total"] <= most(min(bits for _, bits in CLASSES)))
        found = F.filter(low, lambda w: _with(F.substring(block, w["at"] + 1, F.lit(WINDOW)), lambda window: in_class(window, w["total"])))
        return F.transform(found, lambda w: w["at"])

    def in_block(at: Column) -> Column:
        return F.transform(_with(F.substring(s, at + 1, F.lit(BLOCK + WINDOW - 1)), places), lambda i: at + i)

    return F.when(s.rlike("[0-9]"), F.flatten(F.transform(F.sequence(F.lit(0), F.length(s) - WINDOW, F.lit(BLOCK)), in_block))).otherwise(F.array().cast("array<int>"))


def _high_entropy(text: Column, candidates: Column, known: Column, allowed: tuple[str, ...]) -> Column:
    """The stretches of ``candidates`` that random windows cover, outside ``known`` spans."""

    def stretches(starts: Column) -> Column:
        first = F.filter(starts, lambda x, k: (k == 0) | (x - F.get(starts, k - 1) > WINDOW))
        last = F.filter(starts, lambda x, k: (k == F.size(starts) - 1) | (F.get(starts, k + 1) - x > WINDOW))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), F.lit(3).alias("rank"), (b + WINDOW).alias("end")))

    def found(c: Column) -> Column:
        starts = F.transform(_random_windows(F.substring(text, c["start"] + 1, c["end"] - c["start"])), lambda i: c["start"] + i)
        free = F.filter(starts, lambda i: ~F.exists(known, lambda k: (k["start"] < i + WINDOW) & (i < k["end"])))
        return _with(free, stretches)

    def secret(s: Column) -> Column:
        """Whether a stretch has digits and no excuse: a sample word joined to a string long enough by itself is none."""
        core = F.regexp_replace(s, JOINED_WORDS, "")
        kept = s.rlike("[0-9]")
        for pattern in allowed:
            kept = kept & (~s.rlike(pattern) | ((F.length(core) >= WINDOW) & ~core.rlike(pattern)))
        return kept

    spans = F.flatten(F.transform(candidates, found)).cast(_SPANS)
    return F.filter(spans, lambda x: secret(F.substring(text, x["start"] + 1, x["end"] - x["start"])))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Find secrets in every whole text, as (id, text, secrets).

    ``secrets`` is an array of (start, rank, end) in characters, end exclusive,
    by start and then rank, the kind's place in ``KINDS``. Known forms always
    stay; strings of high entropy are added as far as they overlap none of
    these, also when joined to ordinary text, unless they match a pattern in
    ``allowed``. Their spans may take in some of the text next to them. Null texts become empty and have no
    secrets, and texts of any length are scanned whole. Every input row gives
    one row, also repeated ones; an empty table gives none. Ids are passed
    through, and other columns are not read.
    """
    text = F.col("text")
    rows = documents.select(F.col(id_column).alias(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    known = F.concat(_spans(text, ASSIGNED, 0, 2, ASSIGNED_LENGTH), _spans(text, ACCESS_KEY, 1), _spans(text, HEXADECIMAL, 2))
    rows = rows.select(id_column, "text", known.alias("known"), _spans(text, CANDIDATE, 3, 1, WINDOW).alias("candidates"))
    random = _high_entropy(text, F.col("candidates"), F.col("known"), allowed)
    return rows.select(id_column, "text", F.array_sort(F.concat("known", random)).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret, as ``find_secrets`` lists them, replaced by ``mark``."""

    def cut(seen: Column, s: Column) -> Column:
        before = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        parts = F.when(s["start"] >= seen["at"], F.concat(seen["parts"], F.array(before, F.lit(mark)))).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)


def secrets_job(spark, sf_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts, a digest of the known forms, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    of = lambda rank: F.filter("secrets", lambda s: s["rank"] == rank)
    counts = [F.size(of(rank)).cast("bigint").alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])]
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
