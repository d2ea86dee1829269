"""What changed between two versions of a text, from small sketches of their paragraphs.

A text is a bag of paragraph digests; a paragraph of several sentences counts sentence by sentence, and a
long sentence piece by piece. Its own words say where it is cut, so an edit changes only the pieces around it. An
invertible Bloom lookup sketch adds every digest to one cell in each of three tables: its count, the
digest and a check value. Subtracting two versions' sketches cancels what they share. A cell that
holds copies of a single digest gives it away; taking it out of its other two cells uncovers
more, until the sketch is empty. Sketches that stay stuck are made again with twice the cells.

All steps are DataFrame expressions. A version pair's cells stay in one partition from the first table
to the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored

#: Where a text is cut: at line breaks and at white space after the end of a sentence.
BREAKS = r"[\r\n]+|(?<=[.!?])[\x20\t]+"

#: Parts of more characters than this are cut further: after one word in ``WORDS``, and in stretches of more than
#: ``UNSPACED`` characters without white space, as in Chinese, after one character in ``CHARACTERS``.
LONG, WORDS, UNSPACED, CHARACTERS = 128, 16, 32, 64

#: Digests and check values have 32 bits, so that their sums stay far from overflowing.
DIGEST = 1 << 32

#: Cells per digest in the first sketch, cells that each table has besides, and steps of taking digests out.
CELLS, SPARE, STEPS = 2.0, 3, 9

#: Digests whose cells one task takes out. Cells need some hundred times the room of the digests they are made
#: from, so partitions sized by the digests' bytes would not fit in memory.
TASK_DIGESTS = 1 << 18


def paragraph_digests(text: Column) -> Column:
    """The digests of a text's paragraphs as an array of ints, repeats included; empty for null and blank texts."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda part: part != "")
    parts = F.flatten(F.transform(parts, lambda part: F.when(F.length(part) > LONG, _pieces(part)).otherwise(F.array(part))))
    return F.transform(parts, lambda part: _bits(F.xxhash64(part)).cast("long") - DIGEST // 2).cast("array<int>")


def _pieces(part: Column) -> Column:
    """A long part cut where hashes of its words or characters say so; what is still too long is cut by length from there on."""
    ended = lambda unit, ends: F.when(ends, F.concat(unit, F.lit("\n"))).otherwise(unit)

    def end_character(all_: Column, x: Column, i: Column) -> Column:
        before = [F.get(all_, i - back) for back in (3, 2, 1)]
        return ended(x, (i >= 3) & (x != before[-1]) & (F.pmod(F.xxhash64(*before, x), F.lit(CHARACTERS)) == 0))

    def end_word(word: Column) -> Column:
        characters = F.transform(F.array(F.split(word, "")), lambda all_: F.array_join(F.transform(all_, lambda x, i: end_character(all_, x, i)), ""))
        return F.when(F.length(word) > UNSPACED, characters[0]).otherwise(ended(word, F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0))

    words = F.split(part, r"(?<=\s)(?=\S)")
    return F.regexp_extract_all(F.array_join(F.transform(words, end_word), ""), F.lit(f"[^\n]{{1,{LONG}}}"), F.lit(0))


def _bits(value: Column) -> Column:
    return F.pmod(value, F.lit(DIGEST))


def fingerprint(digests: Column) -> Column:
    """The sketch folded into one cell, as text: number of paragraphs, sum of digests, sum of check values."""
    total = lambda of: F.aggregate(digests, F.lit(0).cast("long"), lambda sum_, x: sum_ + of(x))
    parts = [F.size(digests).cast("long"), total(lambda x: x.cast("long") + DIGEST // 2), total(lambda x: _check(x.cast("long") + DIGEST // 2))]
    return F.lower(F.concat_ws("-", *[F.hex(part) for part in parts]))


def _check(digest: Column) -> Column:
    return _bits(F.xxhash64(digest, F.lit(7)))


def _cell(digest: Column, table: int, attempt: int) -> Column:
    """The digest's cell in one of the three tables."""
    return (F.pmod(F.xxhash64(digest, F.lit(11 + table + 3 * attempt)), F.col("width")) + table * F.col("width")).cast("long")


def _entry(cell: Column, n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(cell.alias("cell"), n.cast("long").alias("n"), digests.alias("digests"), checks.alias("checks"))


def _peel(cells: DataFrame, step: int, attempt: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one table out of the other two.

    What is found is kept as a row whose cell is negative.
    """
    table, digest = step % 3, F.when(F.col("n") != 0, F.expr("digests div n"))
    alone = (
        (F.col("cell") >= 0) & (F.expr("cell div width") == table) & (F.col("n") != 0)
        & (digest * F.col("n") == F.col("digests")) & (digest >= 0) & (digest < DIGEST) & (_check(digest) * F.col("n") == F.col("checks"))
    )
    marked = cells.withColumn("digest", F.when(alone, digest))
    out = [_entry(_cell(F.col("digest"), other, attempt), -F.col("n"), -F.col("digests"), -F.col("checks")) for other in range(3) if other != table]
    found = _entry(-1 - F.col("digest"), F.col("n"), F.col("digests"), F.col("checks"))
    same = _entry(F.col("cell"), F.col("n"), F.col("digests"), F.col("checks"))
    return _sum(marked.select("pair", "width", F.explode(F.when(F.col("digest").isNull(), F.array(same)).otherwise(F.array(found, *out))).alias("e")))


def _sum(entries: DataFrame) -> DataFrame:
    summed = entries.groupBy("pair", "width", F.col("e.cell").alias("cell")).agg(*[F.sum(f"e.{c}").alias(c) for c in ("n", "digests", "checks")])
    return summed.filter("n <> 0 or digests <> 0 or checks <> 0")


def differences(pairs: DataFrame, attempt: int = 0) -> DataFrame:
    """The digests that two versions do not share: ``pair``, ``digest``, ``copies``.

    ``pairs`` has a unique ``pair`` and the digests ``before`` and ``after``. ``copies`` is above 0 for
    paragraphs that only the first version has, below 0 for those of the second. A pair whose sketch could not be
    emptied has a row with a null digest.
    """
    digests_in_all = pairs.agg(F.sum(F.size("before") + F.size("after"))).first()[0] or 0
    tasks = (digests_in_all << attempt) // TASK_DIGESTS + 1
    width = F.ceil((F.size("before") + F.size("after")) * CELLS * 2**attempt / 3).cast("int") + SPARE
    digests = (
        pairs.repartition(tasks, "pair").select("pair", width.alias("width"), F.size("before").alias("first"), F.posexplode(F.concat("before", "after")).alias("at", "digest"))
        .select("pair", "width", (F.col("digest").cast("long") + DIGEST // 2).alias("digest"), F.when(F.col("at") < F.col("first"), 1).otherwise(-1).cast("long").alias("sign"))
    )
    entries = F.array(*[_entry(_cell(F.col("digest"), table, attempt), F.col("sign"), F.col("digest") * F.col("sign"), _check(F.col("digest")) * F.col("sign")) for table in range(3)])
    cells = reduce(lambda left, step: _peel(left, step, attempt), range(STEPS + 3 * attempt), _sum(digests.select("pair", "width", F.explode(entries).alias("e"))))
    return cells.select("pair", F.when(F.col("cell") < 0, -1 - F.col("cell")).alias("digest"), F.col("n").alias("copies"))


def likeness(pairs: DataFrame) -> DataFrame:
    """How much two versions share, from 0 to 1: ``pair``, ``likeness``.

    It is the share of both versions' paragraphs that the sketches cancel; 1 if both are empty. Pairs
    whose sketch stays stuck are tried again with twice the cells until none is left.
    """
    left, results, attempt = stored(pairs.select("pair", "before", "after"), "version-pairs"), [], 0
    while True:
        changed = differences(left, attempt).groupBy("pair").agg(F.sum(F.abs("copies")).alias("changed"), F.max(F.col("digest").isNull()).alias("stuck"))
        total = F.size("before") + F.size("after")
        done = stored(
            left.select("pair", total.alias("total")).join(changed, "pair", "left")
            .select("pair", F.coalesce("stuck", F.lit(False)).alias("stuck"), F.when(F.col("total") == 0, 1.0).otherwise(1 - F.coalesce("changed", F.lit(0)) / F.greatest(F.lit(1), F.col("total"))).alias("likeness")),
            "version-likeness",
        )
        results.append(done.filter("not stuck").drop("stuck"))
        stuck = done.filter("stuck").select("pair")
        if stuck.isEmpty():
            return reduce(DataFrame.unionByName, results)
        left, attempt = stored(left.join(stuck, "pair", "left_semi"), "version-retries"), attempt + 1
