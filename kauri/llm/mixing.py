"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a fixed shuffled order and cut into blocks of
equally many words. A schedule of slots decides whose block comes next: the points of a
golden-ratio sequence fall into the sources' cumulative shares, so that every stretch of
the schedule holds each source close to its share. The k-th slot of a source takes its
k-th block, starting over when the source is used up.

Running totals and ranks are taken within small buckets and shifted by the totals of the
buckets before them, so a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kauri.llm.storage import stored

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Points of the sequence lie on a ring of 2**31 places; the step is the odd number nearest the golden section of it.
RING = 1 << 31
STEP = 1327217885

#: Buckets of a source's shuffled order, slots ranked together, and cells that find a point's source.
ORDER_BUCKETS = 1024
SLOT_CHUNK = 1 << 16
SHARE_CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in code point order
    (null last) weigh ``weights``, repeated as often as needed, and share the total of all sizes.
    A source gives at most ``max_repeats`` times its size; what it cannot give is shared among the
    others by weight. With the sources sorted by how soon they are full, one running sum finds the
    common number of words per unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumns({"source_no": place, "weight": weight, "most": F.col("source_size").cast("double") * max_repeats})
    by_fullness = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = by_fullness.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    given = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    level = (total - given) / (F.sum("weight").over(everything) - weighed)
    open_level = ranked.withColumn("level", level).withColumn("level", F.when(F.col("weight") * F.col("level") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "level")))
    target = F.least("most", F.col("weight") * F.coalesce(F.min("level").over(everything)["level"], F.lit(0.0)))
    return open_level.withColumn("target", target).select("source", "source_no", "source_size", "weight", "target")


def block_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix in order: ``slot``, ``source_no``, ``pass``, ``block``, ``words``.

    ``targets`` is the stored result of ``source_targets``. The sequence serves each source within a
    few slots of its quota; surplus slots fall away and missing ones follow at the end, so the words
    taken from a source are its target, rounded down.
    """
    size, quota = F.col("source_size"), F.floor("target").cast("long")
    blocks = F.ceil(size / F.lit(block_words)).cast("long")
    plan = targets.filter((size > 0) & (quota > 0)).select(
        "source_no", quota.alias("quota"), size.alias("source_size"), blocks.alias("blocks"),
        (F.expr("floor(target) div source_size") * blocks + F.ceil((quota % size) / F.lit(block_words))).cast("long").alias("slots"),
    )
    slots = plan.agg(F.sum("slots")).first()[0] or 0
    upto = F.sum("slots").over(Window.orderBy("source_no"))
    edge = lambda column: F.floor(column / F.lit(slots or 1) * F.lit(RING)).cast("long")
    shares = plan.select("source_no", edge(upto - F.col("slots")).alias("low"), edge(upto).alias("high"))
    width = RING // SHARE_CELLS
    cells = shares.filter("low < high").withColumn("cell", F.explode(F.expr(f"sequence(low div {width}, (high - 1) div {width})")))

    point = F.expr(f"((id % {RING}) * {STEP}) % {RING}")
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"), F.expr(f"id div {SLOT_CHUNK}").alias("chunk")).withColumn("cell", F.expr(f"point div {width}"))
    served = points.join(cells, "cell").filter("low <= point and point < high").select("slot", "chunk", "source_no")
    counts = stored(served.groupBy("source_no", "chunk").agg(F.count("*").alias("n")), "mix-slots")
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = served.withColumn("rank", rank).join(counts.select("source_no", "chunk", earlier.alias("earlier")), ["source_no", "chunk"]).select("slot", "source_no", (F.col("rank") + F.col("earlier")).alias("rank"))
    missing = (
        plan.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
        .withColumn("n", F.coalesce("n", F.lit(0))).filter("n < slots")
        .select("source_no", F.explode(F.expr("sequence(n, slots - 1)")).alias("rank"))
        .select((F.lit(slots) + F.col("rank")).alias("slot"), "source_no", "rank")
    )
    left = F.col("quota") - F.col("pass") * F.col("source_size") - F.col("block") * block_words
    return (
        ranked.unionByName(missing).join(plan, "source_no").filter("rank < slots")
        .withColumns({"pass": F.expr("rank div blocks"), "block": F.expr("rank % blocks")})
        .select("slot", "source_no", "pass", "block", F.least(F.lit(block_words), left).alias("words"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 2048, seed: int = 17
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source``, ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the mix takes
    from the source), ``taken`` (words it takes from the document, repeats counted), ``copies`` (how often
    a consumer of whole documents repeats it) and ``slots``, the places in the schedule at which the document's turns begin, one for each
    time the mix goes through its source. Read in the order of their slots, documents keep every source close to
    its share at any time. The same input gives the same result.

    Null and empty texts have size 0 and nothing taken. Rows without a source form a source of their
    own. Repeated rows and ids are separate documents. An empty table gives an empty result.
    """
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumns({"shuffled": F.xxhash64("doc_id", F.lit(seed)), "bucket": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(ORDER_BUCKETS)).cast("int")}),
        "mix-sizes",
    )
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = stored(source_targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats), "mix-targets")
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    earlier = F.coalesce(F.sum("bucket_size").over(Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = stored(known.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size")).select("source_no", "bucket", earlier.alias("earlier")), "mix-offsets")
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("shuffled", "doc_id", "size")
    placed = (
        known.withColumns({"place": F.row_number().over(in_bucket), "end": F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))})
        .join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("earlier") + F.col("end") - F.col("size"))
    )
    spans = F.when(F.col("size") > 0, F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    parts = placed.withColumn("block", F.explode_outer(spans)).withColumns({
        "from": F.greatest(F.lit(0), F.col("start") - F.col("block") * block_words),
        "to": F.least(F.lit(block_words), F.col("start") + F.col("size") - F.col("block") * block_words),
    })
    part = F.greatest(F.lit(0), F.least("to", F.coalesce("words", F.lit(0))) - F.col("from"))
    whole = ["source_no", "bucket", "place", "doc_id", "source", "size", "source_size", "target"]
    return (
        parts.join(block_schedule(targets, block_words), ["source_no", "block"], "left").withColumn("part", part)
        .groupBy(*whole, "pass").agg(F.sum("part").alias("part"), F.min(F.when(F.col("part") > 0, F.col("slot"))).alias("turn"))
        .groupBy(*whole).agg(F.coalesce(F.sum("part"), F.lit(0)).cast("long").alias("taken"), F.sort_array(F.collect_list("turn")).alias("slots"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", F.round(F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0)).cast("int").alias("copies"), "slots")
    )


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes its text, rounded; all columns stay.

    Rows come in the order of the schedule, sorted over all partitions, with a document's repeats as far apart as the mix puts them.
    At most one document per source is taken in part, so rounding moves a source by less than one document.
    Documents without a word have nothing to take and drop out. Rows with the same id, source and size
    are repeated alike.
    """
    mix = mix_sources(docs, weights, max_repeats).filter("copies > 0").groupBy("doc_id", "source", "size").agg(F.max(F.struct("copies", "slots")).alias("mix"))
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("words"))
    same = rows["row.doc_id"].eqNullSafe(mix["doc_id"]) & rows["row.source"].eqNullSafe(mix["source"]) & (rows["words"] == mix["size"])
    turns = F.slice("mix.slots", F.lit(1), F.col("mix.copies"))
    return rows.join(mix, same).select("row", F.explode(turns).alias("turn")).orderBy("turn").select("row.*")
