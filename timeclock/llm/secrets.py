"""Find secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Other long strings go through a battery of
tests: are all characters of their encoding equally frequent, are high and low
ones as mixed, are neighbours as unlike as in random data? Strings that
fail are no secrets. How strict the tests are is set for each length by false
discovery control, as long strings are many and easily told, short ones not.

All work is done by SQL functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.llm.store import stored

_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT = _NAME + r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]+"
LEAST_VALUE = 8
#: A long run of these characters is tested for randomness; some part words of base64 in URLs.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}+"
#: Share of random strings among those that the tests turn away, at most.
FALSE_DISCOVERIES = 0.05

#: Encodings from the narrowest: name, pattern, characters in order. Letters of one case belong to
#: none: at this length compound words can't be told from them.
ENCODINGS = [
    ("hex", "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    ("upper_hex", "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("upper", "^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("lower", "^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("letters", "^(?=.*[A-Z])(?=.*[a-z])[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (
        "base64",
        "^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+$",
        "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
    ),
]
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_ends(sizes: Column) -> Column:
    """Sum of all sizes up to each one. Blocks are summed first, so long arrays stay cheap."""
    zero = F.lit(0).cast("bigint")

    def scan(values: Column, start: Column) -> Column:
        ends = F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(ends, 2, 1 << 30)

    def by_block(sizes: Column) -> Column:
        blocks = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
        return _let(F.transform(blocks, lambda i: F.slice(sizes, i, _BLOCK)), joined)

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, x: a + x))
        starts = F.slice(F.concat(F.array(zero), scan(sums, zero)), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, starts, scan))

    return _let(sizes, by_block)


def matches(text: Column, pattern: str, telling: str) -> Column:
    """Leftmost matches that don't overlap, as structs of ``found``, ``start`` and ``end`` in characters.

    ``telling`` must occur in a text with matches that count; others are not taken apart.
    """
    whole = rf"\G(?s:(.*?))({pattern})"
    gaps, found = (F.regexp_extract_all(text, F.lit(whole), F.lit(i)) for i in (1, 2))

    def placed(found: Column) -> Column:
        sizes = F.zip_with(gaps, found, lambda gap, x: (F.length(gap) + F.length(x)).cast("bigint"))
        span = lambda x, end: F.struct(x.alias("found"), (end - F.length(x)).alias("start"), end.alias("end"))
        return F.zip_with(found, running_ends(sizes), span)

    spans = _let(found, placed)
    return F.when(text.rlike(telling), spans).otherwise(F.array().cast("array<struct<found:string,start:bigint,end:bigint>>"))


def _spans(kind: str, rank: int, found: Column) -> Column:
    named = lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    return F.transform(found, named)


def known_forms(text: Column) -> Column:
    """Spans of assigned secrets, access keys and long hexadecimal strings."""
    assigned = F.filter(
        matches(text, _ASSIGNMENT + _VALUE, _ASSIGNMENT),
        lambda m: F.length(F.regexp_extract(m["found"], f"^{_ASSIGNMENT}({_VALUE})$", 1)) >= LEAST_VALUE,
    )
    kinds = {
        "assign": assigned,
        "access": matches(text, "AKIA[A-Z0-9]{12,}", "AKIA[A-Z0-9]{12}"),
        "hex": matches(text, "[0-9a-f]{32,}", "[0-9a-f]{32}"),
    }
    return F.array_sort(F.concat(*[_spans(kind, rank, found) for rank, (kind, found) in enumerate(kinds.items())]))


def _tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, to within 0.0002."""
    bounded = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), z))
    return _let(bounded, lambda z: F.lit(1.0) / (F.exp(z * z * z * 0.07056 + z * 1.5976) + 1.0))


def randomness(found: Column, alphabet: Column) -> Column:
    """How likely a random string of the alphabet looks as uneven as ``found``, by three tests taken together."""
    n = F.length(found).cast("double")
    k = F.length(alphabet).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    # chi-squared distance of the characters' counts from equal ones
    letters = F.transform(F.sequence(F.lit(1), F.length(alphabet)), lambda i: F.substring(alphabet, i, F.lit(1)))
    squares = F.transform(letters, lambda c: F.pow(F.length(found) - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0)))
    uneven = _tail((k / n * total(squares) - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))

    def runs(high: Column) -> Column:
        """Whether characters of the alphabet's halves come in few long runs, as in names, where capitals are rare."""
        changes = total(F.zip_with(F.slice(high, 1, F.size(high) - 1), F.slice(high, 2, F.size(high) - 1), lambda a, b: F.abs(a - b)))
        return _tail((n - 1 - 2 * changes) / F.sqrt(n - 1))

    def serial(values: Column) -> Column:
        """Whether neighbours are alike."""
        products = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: a * b)
        spread = F.greatest(total(F.transform(values, lambda x: x * x)), F.lit(1e-9))
        return _tail(total(products) / spread * F.sqrt(n))

    def battery(codes: Column) -> Column:
        halves = _let(F.transform(codes, lambda x: F.when(x * 2 > k, 1.0).otherwise(0.0)), runs)
        centred = _let(total(codes) / n, lambda mean: F.transform(codes, lambda x: x - mean))
        return _let(-F.ln(uneven) - F.ln(halves) - F.ln(_let(centred, serial)), lambda x: F.exp(-x) * (1 + x + x * x / 2))

    characters = F.split(found, "")
    return F.least(F.lit(1.0), _let(F.transform(characters, lambda c: F.instr(alphabet, c).cast("double")), battery))


def _candidates(text: Column) -> Column:
    """Strings of a known encoding with their length class and the class of their probability."""
    alphabet = lambda found: F.coalesce(*[F.when(found.rlike(pattern), F.lit(letters)) for _, pattern, letters in ENCODINGS])
    coded = F.filter(matches(text, CANDIDATE, CANDIDATE), lambda m: alphabet(m["found"]).isNotNull())

    def judged(m: Column) -> Column:
        doubt = _let(alphabet(m["found"]), lambda letters: -F.log10(randomness(m["found"], letters)))
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.floor(F.log2((m["end"] - m["start"]).cast("double")) * 4).cast("int").alias("length_class"),
            F.floor(F.least(F.lit(300.0), doubt) * 20).cast("int").alias("doubt"),
        )

    return F.transform(coded, judged)


def _limits(found: DataFrame) -> dict[int, int]:
    """The doubt from which strings of each length class are turned away.

    Step-up control on counts: as many strings are turned away as keep the
    expected share of random ones among them below ``FALSE_DISCOVERIES``. There
    is one row for each length class, so the result is small for any input.
    """
    each = found.select(F.explode("candidates").alias("c")).groupBy("c.length_class", "c.doubt").count()
    rows = each.groupBy("length_class").agg(F.sum("count").alias("all"), F.collect_list(F.struct("doubt", "count")).alias("doubts"))
    at_least = lambda d: F.aggregate(
        F.filter("doubts", lambda x: x["doubt"] >= d), F.lit(0).cast("bigint"), lambda a, x: a + x["count"]
    )
    passing = F.filter("doubts", lambda x: F.pow(F.lit(10.0), -x["doubt"] / 20) <= at_least(x["doubt"]) / F.col("all") * FALSE_DISCOVERIES)
    limits = rows.select("length_class", F.array_min(F.transform(passing, lambda x: x["doubt"])).alias("limit"))
    return {r[0]: r[1] for r in limits.where("limit is not null").collect()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each text, as ``doc_id`` and ``spans`` (``start``, ``rank``, ``end``, ``kind``), a row for each row.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not carried.
    Kinds are ``assign``, ``access``, ``hex`` and ``random``; starts and ends
    count characters. Random strings inside another secret are not told twice.
    Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(documents.select("doc_id", known_forms(text).alias("known"), _candidates(text).alias("candidates")), "secrets")
    limits = _limits(found)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    random = F.filter(
        "candidates",
        lambda c: (F.lit(True) if limit is None else c["doubt"] < F.coalesce(F.try_element_at(limit, c["length_class"]), F.lit(1 << 30)))
        & ~F.exists("known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])),
    )
    return found.select("doc_id", F.array_sort(F.concat("known", _spans("random", 3, random))).alias("spans"))
