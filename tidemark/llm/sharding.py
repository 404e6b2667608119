"""Shards of nearly equal size that hold similar documents: a k-d tree over what texts look like.

The documents are cut in two at a weighted median along the dimension in which they differ most,
and so on until each part is one shard. Medians come from histograms: Spark adds up bytes per
bucket, and only the bucket that holds the median is looked at more closely. All parts of one depth
are searched together. The finished tree is a column expression, so no row is moved to be placed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

BUCKET_BITS = 10
# A point's code along a dimension: where it lies, then a hash of its text that orders equal places.
PLACES, HASH_BITS = 1 << 22, 40
# Rows of a shard that are numbered together.
RUN_ROWS = 100_000


@dataclass
class Cut:
    """Points below ``code`` along ``dimension`` go left, as do those of that code with a ``row`` below."""

    dimension: int
    code: int
    row: int = 0


@dataclass
class Search:
    """The range of values that holds a median; ``code`` is set once the rows of one code are parted."""

    dimension: int
    goal: float
    low: int
    high: int
    below: int = 0
    code: int | None = None

    def shift(self) -> int:
        """A bucket holds values that are equal but for this many bits."""
        return max(0, (self.high - self.low).bit_length() - BUCKET_BITS)

    def narrow(self, buckets: list[Row], slack: float) -> Cut | None:
        """Go on within the bucket that holds the median, or return the cut if that is near enough."""
        buckets = sorted(buckets, key=lambda b: b.low)
        for bucket in buckets:
            if self.below + bucket.size >= self.goal or bucket is buckets[-1]:
                break
            self.below += bucket.size
        self.low, self.high = bucket.low, bucket.high
        one = self.low == self.high
        if bucket.size > slack and not (one and self.code is not None):
            if one:
                self.code, self.low, self.high = self.low, 0, (1 << 62) - 1
            return None
        end = self.low if self.goal - self.below < self.below + bucket.size - self.goal else self.high + 1
        return Cut(self.dimension, end) if self.code is None else Cut(self.dimension, self.code, end)


def _by_node(values: dict[int, int | None], node: Column) -> Column:
    """Look a number up by node; null where there is none."""
    listed = ["null" if (value := values.get(i)) is None else f"{value}L" for i in range(max(values, default=0) + 1)]
    return F.get(F.expr(f"cast(array({', '.join(listed)}) as array<long>)"), node)


def _below(cuts: dict[int, Cut], node: Column, places: Column, row: Column) -> Column:
    """The half that a point of ``node`` falls into: 2 * node or the next number; nodes without a cut stay."""
    place = F.get(places, _by_node({n: c.dimension for n, c in cuts.items()}, node))
    code, first_row = (_by_node({n: getattr(c, part) for n, c in cuts.items()}, node) for part in ("code", "row"))
    left = (place < code) | ((place == code) & (row < first_row))
    return F.when(code.isNull(), node).otherwise(2 * node + F.when(left, 0).otherwise(1))


def _node(cuts: dict[int, Cut], places: Column, row: Column) -> Column:
    """Where a point ends up that starts at the root, node 1."""

    def descend(point: Column, _: Column) -> Column:
        node = _below(cuts, point["node"], point["places"], point["row"])
        return F.struct(node.alias("node"), point["places"].alias("places"), point["row"].alias("row"))

    levels = F.sequence(F.lit(0), F.lit(max(cuts, default=0).bit_length()))
    point = F.struct(F.lit(1).cast("long").alias("node"), places.alias("places"), row.alias("row"))
    return F.aggregate(levels, point, descend, lambda point: point["node"])


def _shapes() -> dict[str, Column]:
    """What texts are told apart by: length, length of a line, and bytes for a character."""
    text = F.coalesce("text", F.lit(""))
    size, lines = F.octet_length(text), F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return {"length": F.log(1 + size), "line": F.log(1 + size / lines), "width": size / F.greatest(F.length(text), F.lit(1))}


def fit_tree(points: DataFrame, shards: int, tolerance: float = 0.01) -> Column:
    """The shard of every point, as an expression over its ``places`` and ``row``.

    Cuts miss their median by ``tolerance`` of a shard at most. Texts that occur often are kept
    together unless a cut within them is needed for that.
    """
    places, node = F.col("places"), F.col("node")
    cuts: dict[int, Cut] = {}
    parts, level, total = {1: (0, shards)}, [1] if shards > 1 else [], 0
    placed = points.withColumn("node", F.lit(1).cast("long"))
    while level:
        ends = placed.select("node", "size", F.posexplode("places").alias("dimension", "code")).groupBy("node", "dimension")
        spans: dict[int, dict] = {}
        for row in ends.agg(F.sum("size").alias("size"), F.min("code").alias("low"), F.max("code").alias("high")).collect():
            spans.setdefault(row.node, {})[row.dimension] = row
        total = total or sum(found[0].size for found in spans.values())
        searches = {}
        for n in level:
            first, count = parts[n]
            parts |= {2 * n: (first, count // 2), 2 * n + 1: (first + count // 2, count - count // 2)}
            if n not in spans:
                cuts[n] = Cut(0, 0)
                continue
            widest = max(spans[n].values(), key=lambda r: (r.high >> HASH_BITS) - (r.low >> HASH_BITS))
            searches[n] = Search(widest.dimension, widest.size * (count // 2) / count, widest.low, widest.high)
        while searches:
            part = {name: _by_node({n: getattr(s, name) for n, s in searches.items()}, node) for name in ("dimension", "code", "low", "high")}
            place = F.get(places, part["dimension"])
            value = F.when(part["code"].isNull(), place).when(place == part["code"], F.col("row"))
            shift = _by_node({n: s.shift() for n, s in searches.items()}, node).cast("int")
            bucket = F.when(value.between(part["low"], part["high"]), F.call_function("shiftright", value - part["low"], shift))
            counted = placed.select("node", "size", value.alias("value"), bucket.alias("bucket")).where("bucket is not null").groupBy("node", "bucket")
            found: dict[int, list[Row]] = {}
            for row in counted.agg(F.sum("size").alias("size"), F.min("value").alias("low"), F.max("value").alias("high")).collect():
                found.setdefault(row.node, []).append(row)
            for n, buckets in found.items():
                if cut := searches[n].narrow(buckets, tolerance * total / shards):
                    cuts[n] = cut
                    del searches[n]
        latest = {n: cuts[n] for n in level}
        level = [child for n in level for child in (2 * n, 2 * n + 1) if parts[child][1] > 1]
        if level:
            placed = saved(placed.withColumn("node", _below(latest, node, places, F.col("row"))))
    return _by_node({n: first for n, (first, count) in parts.items() if count == 1}, _node(cuts, places, F.col("row"))).cast("int")


def shard_documents(df: DataFrame, id: str = "doc_id", shards: int = 40, overhead: int = 16, shapes: dict[str, Column] | None = None) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, replacing columns of these names.

    ``size`` is the bytes of the text (null: none) plus ``overhead``. Shards, numbered from 0, differ
    by a few hundredths of their size, or by what one row weighs if that is more. ``slot`` numbers the
    rows of a shard from 0, in an order that has nothing to do with their text. ``shapes`` are the
    numbers that texts are told apart by; null counts as 0.

    Equal texts share a shard, but for those that a cut has to part to keep sizes equal; rows equal in
    id and text always do. An empty table gives an empty result, and few rows leave shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    measures = [F.coalesce(F.nanvl(shape.cast("double"), F.lit(0.0)), F.lit(0.0)) for shape in (shapes or _shapes()).values()]
    coded = [
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id), text), 2).alias("row"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).alias("hash"),
        F.array(*measures).alias("measures"),
    ]

    # The caller's columns are numbered, so that no name of theirs meets one of ours.
    kept = [c for c in df.columns if c.lower() not in ("size", "shard", "slot")]
    own = [F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(kept)]

    points = saved(df.select(*coded))
    ends = [f(F.col("measures")[i]).alias(f"{f.__name__}{i}") for i in range(len(measures)) for f in (F.min, F.max)]
    found = points.agg(F.count("*").alias("rows"), *ends).first()
    places = []
    for i in range(len(measures)):
        low, high = found[f"min{i}"] or 0.0, found[f"max{i}"] or 0.0
        where = F.floor((F.col("measures")[i] - low) / ((high - low) or 1.0) * (PLACES - 1)).cast("long")
        places.append(F.shiftleft(where, HASH_BITS).bitwiseOR(F.col("hash")))
    points = points.select("size", "row", F.array(*places).alias("places"))
    shard = fit_tree(points, shards)
    runs = found.rows // (shards * RUN_ROWS) + 1
    run = (F.col("row") % runs).cast("int")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = points.select(shard.alias("shard"), run.alias("run")).groupBy("shard", "run").count()
    starts = counts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    placed = df.select(*own, *coded).withColumn("places", F.array(*places)).withColumns({"shard": shard, "run": run})
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1)
    slot = (F.col("start") + F.col("place")).alias("slot")
    return numbered.join(starts, ["shard", "run"], "left").select(*[F.col(f"column{i}").alias(c) for i, c in enumerate(kept)], "size", "shard", slot)
