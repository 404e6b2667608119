"""Quality rules: counts, and the divergence of a text from its language."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT = 5
# The most frequent words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
}


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _shares(counts: list[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.array(*[F.coalesce(n / F.nullif(total, F.lit(0)), F.lit(0.0)) for n in counts])


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur more than once in the text."""
    texts = texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    last = F.size("hashes") - REPEAT
    window = lambda i: F.xxhash64(*[F.get("hashes", i + j) for j in range(REPEAT)])
    texts = texts.withColumn("windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    texts = texts.withColumn("placed", F.when(some, placed))
    same = lambda x, at: F.coalesce(F.get("placed", at)["w"] == x["w"], F.lit(False))
    again = F.filter("placed", lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | same(x, i + 1))
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    add = lambda so_far, i: F.struct((i + REPEAT).alias("end"), (so_far["n"] + i + REPEAT - F.greatest(i, so_far["end"])).alias("n"))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda so_far: so_far["n"])
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "windows", "placed")


def _features(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    by_language = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    common = F.coalesce(F.element_at(by_language, F.coalesce("lang", F.lit(""))), F.array().cast("array<string>"))
    texts = docs.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"), common.alias("common"))
    texts = _repeated_words(texts)
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    places = F.filter(F.transform("words", lambda w: F.array_position("common", w)), lambda i: i > 0)
    texts = texts.select(
        "doc_id",
        "lang",
        F.length("text").alias("chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        *[_count_of(F.col("text"), chars).alias(name) for name, chars in (("upper", string.ascii_uppercase), ("digits", string.digits), ("marks", ".,;:!?'\"()-"))],
        places.alias("places"),
    )
    classes = [F.col("chars") - F.col("word_chars"), *map(F.col, ("n_symbols", "upper", "digits", "marks"))]
    rest = F.col("word_chars") - sum((F.col(c) for c in ("upper", "digits", "marks")), F.col("n_symbols"))
    most = max(map(len, COMMON_WORDS.values()))
    # A second parameter of the function would get the index of the element.
    times = lambda k: F.size(F.filter("places", lambda i: i == k))
    words = [times(k) for k in range(1, most + 1)]
    return texts.select(
        *["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        _shares([*classes, rest]).alias("classes"),
        _shares([*words, F.col("n_words") - F.size("places")]).alias("common"),
    )


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal ones, 1 for ones without overlap."""
    half = lambda x, m: F.when(x > 0, x * F.log2(x / m) / 2).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: half(x, (x + y) / 2) + half(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)))


def quality_rules(docs: DataFrame, max_classes: float = 0.17, common_quantile: float = 0.999, min_words: int = 50) -> DataFrame:
    """Judge texts by counts and by their distance from the average text of their language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. A text fails the base rules with under 10 words,
    or if over a fifth of its words stand in repeated 5-word windows. The others are kept unless the
    shares of character classes or of common words are too far (Jensen-Shannon distance) from the
    average of the language. For character classes, the limit is ``max_classes``. For common words,
    each language has its own: the ``common_quantile`` of the distances of its texts that have any,
    but always less than the distance of a text without common words. Texts under ``min_words`` words
    are too short for these histograms and are only held to the base rules.

    Returns ``doc_id``, the counts, both distances, ``base_failed`` and ``kept``. A null text is
    empty. Documents without a language, or with one that has no list of common words, are compared
    with each other. The average of common words is over the texts that have any, so that it holds
    in a language that is mostly gibberish; if no text has any, this rule rejects nothing.
    """
    features = saved(_features(docs))
    most = max(map(len, COMMON_WORDS.values()))
    some = F.get("common", F.lit(most)) < 1
    average = lambda name, size, which: F.array(*[F.avg(F.when(which, F.get(name, F.lit(i)))) for i in range(size)])
    usual = saved(
        features.where("n_words > 0")
        .groupBy(F.col("lang").alias("of"))
        .agg(average("classes", 6, F.lit(True)).alias("usual_classes"), average("common", most + 1, some).alias("usual_common"))
    )
    distances = features.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        ((F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)).alias("base_failed"),
        divergence(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
        F.when(F.get("usual_common", F.lit(0)).isNull(), 0.0).otherwise(divergence(F.col("common"), F.col("usual_common"))).alias("common_distance"),
        F.when(some & (F.col("n_words") >= min_words), True).alias("typical"),
        divergence(F.array(*[F.lit(0.0)] * most, F.lit(1.0)), F.col("usual_common")).alias("without"),
    )
    # Rounded up, the distances have few values, so that the exact quantile needs little memory.
    steps = F.when(F.col("typical"), F.ceil(F.col("common_distance") * 1000) / 1000).alias("step")
    limits = saved(
        distances.select("lang", "without", steps)
        .groupBy(F.col("lang").alias("of"))
        .agg(F.expr(f"percentile_disc({common_quantile}) WITHIN GROUP (ORDER BY step)").alias("quantile"), F.max("without").alias("without"))
        .select("of", F.least("quantile", F.col("without") * 0.99).alias("max_common"))
    )
    judged = distances.drop("typical", "without").join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
    usual_words = F.coalesce(F.col("common_distance") <= F.col("max_common"), F.lit(True))
    close = (F.col("n_words") < min_words) | ((F.col("class_distance") <= max_classes) & usual_words)
    return judged.withColumn("kept", ~F.col("base_failed") & close).drop("lang", "of", "max_common")
