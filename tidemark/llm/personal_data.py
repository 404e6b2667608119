"""Find personal data: exact formats, and phone numbers without a country code that boosted trees accept."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

LOCAL = r"[A-Za-z0-9._%+-]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Each format matches leftmost and without overlap. A match never starts inside a run that has failed,
# which keeps the search linear in long runs.
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A number in groups without a country code.
    "number": r"(?<![0-9+])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
KINDS = list(FORMATS)
PHONE, NUMBER = KINDS.index("phone"), KINDS.index("number")
# Grouped by thousands.
AMOUNT = r"^[0-9]{2,3}(?:\.[0-9]{3}\.|\x20[0-9]{3}\x20)[0-9]{3}$"
FEATURES = ["after_digit", "before_digit", "digits", "after_letter", "before_letter", "after_mark"]


def _matches(text: Column, kind: str) -> Column:
    """Kind, place and value of every match; the pieces between matches give the places."""
    found = F.regexp_extract_all(text, F.lit(FORMATS[kind]), F.lit(0))
    between = F.split(text, FORMATS[kind])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>").alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    return F.aggregate(pairs, start, add, lambda x: x["spans"])


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and summed, makes the total end in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: Column, value: Column, digits: Column) -> Column:
    n = F.length(digits)
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == 2, F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
        .when(kind == 3, n.between(9, 15))
        .otherwise(False)
    )


def _written(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, mistaken: float = 0.01) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in ``text``.

    Generators propose spans, which may overlap. Those that pass the checks of their format (ranges,
    number of digits, check digit) are always reported. Phone numbers without a country code have no
    such check. Gradient-boosted trees learn them from all digit groups that a check tells apart: those
    of checked phone numbers, without their country code, against those in addresses, card numbers and
    amounts. Other digit groups are added if their score is over what a share of ``mistaken`` of the
    look-alikes reaches that the trees have not seen.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (checked spans as
    ``kind:start:end`` in characters, end exclusive, by start, comma-joined) and ``spans`` (all spans;
    the added ones are of kind ``number``). A null text is empty. Rows equal in ``doc_id`` and
    ``text`` have equal results. Without both phone numbers and look-alikes there is nothing to learn
    and nothing is added.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", "text").alias("of")
    # Texts without a digit or an @ hold none of the formats.
    spans = F.when(text.rlike("[0-9@]"), F.concat(*[_matches(text, kind) for kind in KINDS]))
    proposed = docs.select(key, text.alias("text"), F.explode(spans).alias("s"))
    digits = F.regexp_replace("s.value", "[^0-9]", "")
    is_like = lambda c, pattern: F.coalesce(c.rlike(pattern), F.lit(False)).cast("double")
    before = F.substring("text", F.greatest(F.col("s.start") - 5, F.lit(1)), F.least(F.col("s.start"), F.lit(6)))
    before = F.regexp_replace(before, r"\+[0-9]{1,3}[\x20.-]?$", "")
    after = F.substring("text", F.col("s.end") + 1, F.lit(2))
    checked = proposed.select(
        "of", "s.kind", "s.start", "s.end", _valid(F.col("s.kind"), F.col("s.value"), digits).alias("valid"),
        F.col("s.value").rlike(AMOUNT).alias("amount"), F.length(digits).cast("double").alias("digits"),
        is_like(before, r"[0-9][\x20.-]?$").alias("after_digit"), is_like(after, r"^[\x20.-]?[0-9]").alias("before_digit"),
        is_like(before, r"\p{L}$").alias("after_letter"), is_like(after, r"^\p{L}").alias("before_letter"), is_like(before, r"[\p{P}\p{S}]$").alias("after_mark"),
    )
    spans = saved(_labelled(checked.where(F.col("valid") | (F.col("kind") == NUMBER)).distinct()))
    found = spans.where("valid").select("of", "kind", "start", "end", "valid").union(_accepted(spans.where(F.col("kind") == NUMBER), mistaken))
    chosen = found.groupBy("of").agg(F.collect_list(F.struct("kind", "start", "end", "valid")).alias("found"))
    rows = docs.select("doc_id", key).join(chosen, "of", "left")
    found = F.coalesce("found", F.array().cast("array<struct<kind:int,start:int,end:int,valid:boolean>>"))
    base = F.filter(found, lambda s: s["valid"])
    count = lambda i: F.size(F.filter(base, lambda s: s["kind"] == i)).cast("long")
    return rows.select("doc_id", *[count(i).alias(f"n_{KINDS[i]}") for i in range(4)], _written(base).alias("base"), _written(found).alias("spans"))


def _labelled(spans: DataFrame) -> DataFrame:
    """Add ``free`` (no checked span overlaps) and ``label``: 1 for the end of a phone number, 0 for look-alikes."""
    in_order = Window.partitionBy("of").orderBy("start", "end", "kind")
    earlier, later = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    spans = spans.withColumns({
        "last": F.max(F.when(F.col("valid"), F.struct("end", "kind"))).over(earlier),
        "next": F.min(F.when(F.col("valid"), F.struct("start", "kind"))).over(later),
    })
    inside = F.coalesce(F.col("last.end") > F.col("start"), F.lit(False))
    reaches = F.coalesce(F.col("next.start") < F.col("end"), F.lit(False))
    other = (inside & (F.col("last.kind") != PHONE)) | (reaches & (F.col("next.kind") != PHONE))
    phone = inside & (F.col("last.kind") == PHONE) & (F.col("last.end") == F.col("end"))
    return spans.withColumns({"free": ~inside & ~reaches, "label": F.when(other | F.col("amount") & ~phone, 0.0).when(phone, 1.0)}).drop("last", "next", "amount")


def _accepted(numbers: DataFrame, mistaken: float) -> DataFrame:
    """The free digit groups without a label that the trees take for phone numbers."""
    held_out = (F.pmod(F.xxhash64("of", "start"), F.lit(5)) == 0).alias("held_out")
    # The features have few values, so all labelled digit groups come down to few rows with a count each.
    labelled = numbers.where("label is not null").groupBy(held_out, "label", *FEATURES).agg(F.count("*").alias("times"))
    labelled = saved(labelled.repartition(1).sortWithinPartitions("held_out", "label", *FEATURES))
    kinds = {tuple(r) for r in labelled.select("held_out", "label").distinct().collect()}
    columns = ["of", "kind", "start", "end", F.lit(False).alias("valid")]
    if not {(False, 0.0), (False, 1.0), (True, 0.0)} <= kinds:
        return numbers.where(F.lit(False)).select(columns)
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="times").fit(gather.transform(labelled.where("not held_out")))
    score = lambda rows: trees.transform(gather.transform(rows)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    limit = score(labelled.where("held_out and label = 0")).agg(F.percentile("score", F.lit(1 - mistaken), F.col("times"))).first()[0]
    return score(numbers.where("free and label is null")).where(F.col("score") > max(0.5, limit)).select(columns)
