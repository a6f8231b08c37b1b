"""Document fingerprints: one-permutation MinHash with DataFrame functions only.

All word shingles of a text are hashed once. The hash's top bits name one of 128 bins, and each
bin keeps its smallest hash. An empty bin asks other bins in a random order of its own and borrows from
the first filled one, so that equal sets borrow alike and empty bins borrow independently. Of every value
the eight low bits are stored; chance agreement of those is taken out of the likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS, LOW_BITS = 7, 8
BINS = 1 << BIN_BITS
#: Random bins that an empty one asks before it takes the filled one whose number hashes lowest with its own.
TRIES = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    def runs(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (size - 1)),
                           lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, size))))
    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda hashes: F.when(F.size(hashes) >= size, runs(hashes)).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
                .otherwise(F.array().cast("array<bigint>")))


def sketch(text: Column, shingle: int = 5) -> Column:
    """The low bits of all bins (array of tinyint) for a text; empty without words, NULL counts as empty."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D\x20]+"), lambda w: w != "")

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1))))

    def filled(firsts: Column) -> Column:
        def borrowed(bins: Column, b: Column) -> Column:
            tries = (F.get(bins, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS))) for k in range(TRIES))
            closest = F.array_min(F.transform(firsts, lambda x: F.struct(F.xxhash64(b, _bin(x)), x.alias("x"))))["x"]
            return F.coalesce(F.get(bins, b), *tries, closest)

        numbers = F.array(*(F.lit(b).cast("bigint") for b in range(BINS)))
        own = _let(F.transform(firsts, _bin), lambda at: F.transform(
            numbers, lambda b: F.get(firsts, (F.array_position(at, b) - 1).cast("int"))))
        return _let(own, lambda bins: F.transform(numbers, lambda b: borrowed(bins, b.cast("int"))))

    values = _let(F.sort_array(_shingles(words, shingle)), lambda ordered: _let(least(ordered), lambda firsts: F.when(
        F.size(firsts) > 0, filled(firsts)).otherwise(F.array().cast("array<bigint>"))))
    half = 1 << (LOW_BITS - 1)
    return F.transform(values, lambda v: (v.bitwiseAND(2 * half - 1) - half).cast("tinyint"))


def packed(bins: Column) -> Column:
    """A sketch as text: two hexadecimal digits a bin."""
    return F.lower(F.array_join(F.transform(bins, lambda v: F.substring(F.hex(v.cast("int") + 384), 2, 2)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches' shingle sets: 1 for two without words, 0 if only one has none."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    chance = 2.0 ** -LOW_BITS
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next(rows: DataFrame, order: str, columns: dict[str, str], stretch: int = 500) -> DataFrame:
    """Add values of the next row in descending ``order`` (an integer column); after the last comes the first.

    ``columns`` maps new names to the columns whose next value they take. Rows are dealt to stretches of about
    ``stretch`` rows between ids taken from the data, up to 10,000 stretches; the top row of each is also sent to the one above. NULLs come last, and rows with
    equal ids follow each other by a hash of the row.
    """
    facts = rows.agg(F.count(order).alias("n"), F.max(order).alias("top")).first()
    parts = max(1, min(10_000, facts["n"] // stretch))
    shares = [k / parts for k in range(1, parts)]
    found = rows.agg(F.percentile_approx(order, shares, 100 * parts)).first()[0] if shares else []
    bounds = F.array(*map(F.lit, sorted(set(found or [])))).cast("array<bigint>")
    at, own = F.col(order), F.size(F.filter(bounds, lambda b: b < F.col(order)))
    copies = F.filter(F.array(F.struct(own.alias("part"), F.lit(False).alias("guard")),
                              F.when(F.array_contains(bounds, at), F.struct((own + 1).alias("part"), F.lit(True).alias("guard"))),
                              F.when(at.eqNullSafe(F.lit(facts["top"])), F.struct(F.lit(0).alias("part"), F.lit(True).alias("guard")))),
                      lambda c: c.isNotNull())
    dealt = rows.withColumn("__tie", F.xxhash64(*rows.columns)).withColumn("__to", F.explode(copies))
    # the wrapped first row must come after the guard-free rows of the lowest stretch only
    line = Window.partitionBy("__to.part").orderBy("__to.guard", at.desc_nulls_last(), "__tie")
    return (dealt.select("*", *(F.lead(c).over(line).alias(new) for new, c in columns.items()))
            .where(~F.col("__to.guard")).drop("__to", "__tie"))
