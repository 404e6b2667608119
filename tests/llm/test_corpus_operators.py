"""Corpus operators against plain Python on small rows, odd ones included.

All texts are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from tidemark.llm import byte_repeats
from tidemark.llm.byte_repeats import remove_repeated_bytes
from tidemark.llm.contamination import mark_contamination
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.membership import mark_possible
from tidemark.llm.mixture import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import FEATURES, PHONE, _accepted, find_personal_data
from tidemark.llm.phrase_repeats import remove_repeated_phrases
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.rules import COMMON_WORDS, quality_rules
from tidemark.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnorstué") for _ in range(pick.randint(2, 9))) for _ in range(n))


def texts() -> list[str | None]:
    shared, line = prose(1, 90), "A Line That Is Longer Than Forty Characters For Sure"
    near = prose(2, 300).split()
    edited = near[:150] + ["changed"] + near[151:]
    rows = [None, "", " \n\t", "one", "one", prose(3, 4), prose(3, 4), "z" * 900, prose(4, 20_000)]
    rows += [f"{prose(10 + i, 40)} {shared} {prose(30 + i, 30)}\n{line}{' ' * i}\nshort" for i in range(7)]
    return [*rows, " ".join(near), " ".join(edited), re.sub("[a-z]", lambda m: m[0].upper(), " ".join(near))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, -1, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes(docs):
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        hit = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                hit[k : k + 400] = b"\1" * 400
        expected[i] = (len(b), sum(hit), len(re.findall(b"\1+", bytes(hit))), digest(bytes(x for x, y in zip(b, hit) if not y)))
    out = remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == expected
    assert expected[7][1] == 900


def test_equal_pieces_are_compared_once(spark, monkeypatch):
    compare = byte_repeats._compare

    def once(pieces):
        assert pieces["piece"].is_unique
        return compare(pieces)

    monkeypatch.setattr(byte_repeats, "_compare", once)
    rows = [(i, f"{prose(i, 50)} {prose(1000, 200)}") for i in range(40)]
    out = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_spans == 1 and r.n_removed >= len(prose(1000, 200).encode()) for r in out)


def test_repeated_phrases(docs):
    words = {i: WORD.findall(t or "") for i, t in enumerate(texts())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        hit = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(w), len(hit), " ".join(x for k, x in enumerate(w) if k not in hit))
    out = remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed", "text")
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == expected


def test_repeated_lines_stay_in_the_last_document(docs):
    out = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert [out[i].n_dropped for i in range(9, 16)] == [1] * 6 + [0]
    assert out[9].text.endswith("\nshort") and out[9].n_lines == 3
    assert (out[0].text, out[0].n_lines, out[1].text, out[9].row) == (None, 1, "", "x")


def test_repeated_lines_whatever_columns_are_called(docs):
    named = docs.select("doc_id", "text", *[F.lit(7).alias(c) for c in ("before", "kept", "keys", "of", "key")])
    out = {r.doc_id: r for r in drop_repeated_lines(named).collect()}
    assert out[9].n_dropped == 1 and {(r.before, r.kept, r.keys, r.of, r.key) for r in out.values()} == {(7,) * 5}


def test_mixture_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source], taken[r.source], target[r.source] = size[r.source] + r.size, taken[r.source] + r.taken, r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}


def test_contamination_counts_long_and_short_items(spark, docs):
    items = spark.createDataFrame([(1, prose(1, 90)), (2, "ONE"), (3, None), (4, "?!"), (20, prose(99, 12))], "item_id long, text string")
    out = {r.doc_id: r for r in mark_contamination(docs, items).collect()}
    assert [(out[i].n_hit, out[i].item_ids) for i in (0, 1, 3, 9, 16)] == [(0, ""), (0, ""), (1, "2"), (90, "1"), (0, "")]


def test_near_duplicate_groups(docs):
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert [out[i] for i in (0, 1, 2)] == [(0, 0), (0, 1), (0, 2)]
    assert [out[i][1] for i in (3, 4, 5, 6, 16, 17, 18)] == [3, 3, 5, 5, 16, 16, 16]
    assert [out[i][1] for i in range(9, 16)] == list(range(9, 16))


def test_one_row_of_each_group_stays(spark):
    rows = [(None, prose(1, 60)), (5, prose(2, 60)), (5, prose(2, 60)), (None, prose(2, 60)), (7, prose(3, 60))]
    out = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, out), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_personal_data_formats(spark):
    text = "é a.b@c.example.org, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 +1 (202) 555-0101"
    out = find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "1" * 3000)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[2].base == rows[3].base == ""
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_phone) == (1, 1, 1)
    assert rows[1].base.startswith("email:2:19,ip:21:31") and set(rows[1].base.split(",")) <= set(rows[1].spans.split(","))


def test_address_with_very_many_labels(spark):
    # The address is made up.
    long = "a@b" + ".b" * 50_000
    row = find_personal_data(spark.createDataFrame([(1, f"write to {long} now")], "doc_id long, text string")).first()
    assert row.base == f"email:9:{9 + len(long)}"


def test_phone_numbers_without_country_code(spark):
    # All numbers are made up.
    rows = [f"call +1 ({200 + i}) 555-{1000 + 7 * i} or 10.{100 + i}.{200 - i}.{101 + i} now" for i in range(60)]
    rows[:20] = [f"{row}, paid by 4111 1111 1111 1111" for row in rows[:20]]
    rows += ["call (202) 555-0101 now", "call 202-555-0101 now", "part 4000 1234 5678 9999 now", "cost 12.345.678 now", "host 300.301.302.303 now"]
    out = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [out[i].spans for i in range(60, 65)] == ["number:5:19", "number:5:17", "", "", ""]
    assert all(out[i].spans == out[i].base and (out[i].n_phone, out[i].n_ip) == (1, 1) for i in range(60))


def test_rare_phone_numbers_are_learned_among_many_look_alikes(spark):
    # Made-up features of 30,000 digit groups: the last 200 in hash order end phone numbers, the next 10 are to be judged.
    place = F.row_number().over(Window.orderBy(F.xxhash64("of", "start").desc()))
    groups = spark.range(30_000).select(F.col("id").alias("of"), F.lit(PHONE + 1).alias("kind"), F.lit(0).alias("start"), F.lit(12).alias("end"))
    groups = groups.withColumn("place", place).withColumn("free", F.col("place").between(201, 210))
    groups = groups.withColumn("label", F.when(F.col("place") <= 200, 1.0).when(~F.col("free"), 0.0))
    look_alike = (F.col("place") > 210).cast("double")
    numbers = groups.select("*", *[(F.lit(10.0) if name == "digits" else look_alike).alias(name) for name in FEATURES])
    found = {r.of for r in _accepted(numbers, 0.01).collect()}
    assert found == {r.of for r in groups.where("free").collect()}


def test_quality_rules(docs):
    out = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert (out[0].n_words, out[0].base_failed, out[8].n_words, out[8].n_repeat_words) == (0, True, 20_000, 0)


def test_texts_without_common_words_are_rejected(spark):
    common = COMMON_WORDS["en"]
    plain = {i: [w for w in prose(i, 240).split() if w not in common and w not in COMMON_WORDS["de"]] for i in range(90)}
    rows = [(i, " ".join(w if k % 5 else f"{w} {common[(i + k // 5) % 12]}" for k, w in enumerate(plain[i])), "en") for i in range(30)]
    # Most texts of one language have no common word, and none of the other's has any.
    rows += [(i, " ".join(plain[i]), "en" if i < 80 else "de") for i in range(30, 90)]
    out = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed or r.class_distance > 0.17 for r in out.values())
    assert [i for i in sorted(out) if out[i].kept] == [*range(30), *range(80, 90)]


@pytest.mark.parametrize("fit,score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_classifiers_learn_a_marked_word(spark, fit, score):
    rows = [(i, prose(i, 60) + (" grumblefump" * 3 if i % 2 else "") + " " + prose(i + 999, 60), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit(table.where("doc_id < 300"))
    held_out = score(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == r.label for r in held_out) >= 95
    assert all(0 <= r.score <= 1 for r in score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect())


@pytest.mark.parametrize("fit,score,expected", [(fit_quality, score_quality, 0.5), (fit_toxicity, score_toxicity, 0.0)])
def test_classifiers_without_labels(docs, empty, fit, score, expected):
    for unlabelled in (empty.withColumn("label", F.lit(1)), docs.withColumn("label", F.lit(None).cast("int"))):
        scores = [r.score for r in score(docs, fit(unlabelled)).collect()]
        assert len(scores) == len(texts()) and scores == pytest.approx([expected] * len(scores), abs=1e-3)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases, drop_repeated_lines, mix_sources, near_duplicates, find_personal_data, quality_rules])
def test_empty_table(empty, operator):
    assert operator(empty).collect() == []


def test_membership_filter_misses_no_key(spark):
    """Keys are hashed instead of sorted, none is missed, null included, and hardly any other row is kept."""
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    marked = mark_possible(rows, "key", rows.where("key is null or key % 4 = 0"))
    assert "SortAggregate" not in marked._jdf.queryExecution().executedPlan().toString()
    possible = {r.key for r in marked.where("possible").collect()}
    wanted = {None, *range(4, 20_000, 4)}
    assert wanted <= possible and len(possible - wanted) < 20
    assert mark_possible(rows, "key", rows.limit(0)).where("possible").count() == 0
