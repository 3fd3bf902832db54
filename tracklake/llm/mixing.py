"""Mixing sources to target weights by pivotal rounding of copy counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.storage import stored
from tracklake.session import work_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK = 64
_UNIT = "struct<id: bigint, size: bigint, share: double>"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the whole size by them.  A target stops at three times its source's
    size, and the others share the excess by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    capped = sources.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size"))
    # The sources that reach their cap come first in this order, so one pass of
    # running sums tells what a unit of weight gets once they are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = capped.withColumn("unit", left / open_weight).withColumn("full", F.col("unit") * F.col("weight") > F.col("cap"))
    unit = F.max(F.when(~F.col("full"), F.col("unit"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", unit * F.col("weight")))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row per row: ``doc_id``, ``source``, ``size`` (words of the text,
    0 for null), ``source_size``, ``target``, ``copies`` (0 to 3) and ``taken``
    (copies times size).  A source's taken words miss its target by less than
    its largest document.  The choice depends on the rows and ``seed`` alone.
    Rows that share doc_id and source get the same number of copies, as one
    document of their joint size.

    All documents of a source want the same number of copies; its whole part is
    given to each.  The fractional parts are rounded in pairs: mass moves from
    one document to the other at random, in words, until one of them is 0 or 1,
    and the other goes on.  Blocks of documents do this side by side, and what
    each leaves over meets in blocks of the next level, up to one per source.
    """
    folder = work_dir(docs.sparkSession, "mix")
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    sized = stored(docs.select("doc_id", "source", size.cast("bigint").alias("size")), folder, "sizes")
    units = sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    units = stored(units, folder, "units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    sources = stored(sources, folder, "sources")
    targets = source_targets(sources.select("source", "source_size"), weights)
    wanted = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    targets = stored(targets.withColumn("wanted", wanted), folder, "targets")

    blocks = targets.select("source", (F.col("wanted") % 1).alias("share")).join(
        sources.select(F.col("source").alias("same"), F.ceil(F.col("units") / BLOCK).alias("blocks")),
        F.col("source").eqNullSafe(F.col("same")),
    )
    level = units.where("size > 0").alias("u").join(blocks.alias("b"), F.expr("u.source <=> b.source")).select(
        "u.source",
        F.expr("pmod(xxhash64(u.doc_id, 0), b.blocks)").alias("block"),
        F.struct(F.col("u.doc_id").alias("id"), F.col("u.size").alias("size"), F.col("b.share").alias("share")).alias("unit"),
    )
    width = sources.agg(F.max(F.ceil(F.col("units") / BLOCK))).first()[0] or 1
    rounded = []
    step = 0
    while True:
        level = level.groupBy("source", "block").agg(F.expr(_rounding(seed)).alias("out"))
        level = stored(level, folder, f"rounded-{step}")
        rounded.append(level.select("source", F.inline("out.done")))
        level = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("out.left").alias("unit"))
        if width == 1:
            break
        width = -(-width // BLOCK)
        step += 1
    # One document per source is left; it is taken with its own probability.
    last = level.select("source", "unit.id", F.expr(f"{_draw(seed, 'unit.id', 'unit.size')} < unit.share").alias("up"))
    chosen = last
    for part in rounded:
        chosen = chosen.union(part)
    chosen = stored(chosen.where("up").toDF("source", "doc_id", "up"), folder, "chosen")

    priced = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target", F.floor("t.wanted").alias("whole")
    )
    both = priced.alias("d").join(chosen.alias("c"), F.expr("d.source <=> c.source and d.doc_id <=> c.doc_id"), "left")
    counted = both.select("d.*", (F.col("whole") + F.coalesce("c.up", F.lit(False)).cast("int")).alias("copies"))
    return counted.drop("whole").withColumn("taken", F.col("copies") * F.col("size"))


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    copies = mixed_copies(docs, weights, seed).where("copies > 0").select("source", "doc_id", "copies").distinct()
    same = F.expr("d.source <=> c.source and d.doc_id <=> c.doc_id")
    return docs.alias("d").join(copies.alias("c"), same).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int")))
    ).select("d.*")


def _draw(seed: int, *values: str) -> str:
    """A number from 0 to 1 that the values determine."""
    return f"(pmod(xxhash64({', '.join(values)}, {seed}), 1048576) / 1048576D)"


def _rounding(seed: int) -> str:
    """SQL that folds a block's units: (done: rounded units, left: the one still fractional).

    ``s.left`` is the document carried on and ``u`` the next.  ``up`` is the mass
    that would complete one of them if it moved to ``s.left``, ``down`` if it
    moved to ``u``; the odds keep every document's expected copies.
    """
    up = "least(s.left.size * (1 - s.left.share), u.size * u.share)"
    down = "least(s.left.size * s.left.share, u.size * (1 - u.share))"
    odds = f"{_draw(seed, 's.left.id', 'u.id')} * (m.up + m.down) < m.down"
    moved = f"""transform(array(struct({up} AS up, {down} AS down)), m ->
        if(m.up + m.down = 0 OR {odds}, struct(true AS rises, m.up AS mass), struct(false AS rises, -m.down AS mass)))[0]"""
    # s.left is settled, and u goes on, unless u runs dry or full first.
    shares = f"""transform(array({moved}), m -> struct(
        s.left.share + m.mass / s.left.size AS a, u.share - m.mass / u.size AS b,
        if(m.rises, s.left.size * (1 - s.left.share) <= u.size * u.share,
                    s.left.size * s.left.share <= u.size * (1 - u.share)) AS settled))[0]"""
    unit = "named_struct('id', {0}.id, 'size', {0}.size, 'share', greatest(0D, least(1D, r.{1})))"
    done = "array(named_struct('id', {0}.id, 'up', r.{1} > 0.5))"
    step = f"""transform(array({shares}), r -> named_struct(
        'done', concat(s.done, if(r.settled, {done.format('s.left', 'a')}, {done.format('u', 'b')})),
        'left', if(r.settled, {unit.format('u', 'b')}, {unit.format('s.left', 'a')})))[0]"""
    ordered = "sort_array(collect_list(unit))"
    start = f"named_struct('done', cast(array() AS array<struct<id: bigint, up: boolean>>), 'left', cast(null AS {_UNIT}))"
    first = "named_struct('done', s.done, 'left', u)"
    return f"aggregate({ordered}, {start}, (s, u) -> if(s.left IS NULL, {first}, {step}))"
