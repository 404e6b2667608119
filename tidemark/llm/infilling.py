"""Training examples for filling in the middle: a text is cut in three and its parts reordered."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import texts
from tidemark.llm.wavelet import WaveletMatrix, classes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "n long, form string, prefix_units long, middle_units long, output string"


def _draws(id: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _cut(unit: str, plain_percent: int, suffix_first_percent: int) -> Callable:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(text: bytes, form: str, a: int, b: int) -> bytes:
        p, s, m = marks
        if form == "plain":
            return text
        if form == "spm":
            return b"".join([s, text[b:], p, text[:a], m, text[a:b]])
        return b"".join([p, text[:a], s, text[b:], m, text[a:b]])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.array([batch.column(f"draw{i}") for i in range(4)], np.int64)
            for run in texts(batch.column("text")):
                h = draws[:, run.first : run.last]
                starts, ends = run.offsets[:-1], run.offsets[1:]
                matrix = WaveletMatrix(classes(run.data, starts))
                before = matrix.units(unit, starts)
                n = matrix.units(unit, ends) - before
                cuts = np.sort(h[:2] % (n + 1), axis=0)
                first, second = (matrix.locate(unit, before + cut, starts, ends) for cut in cuts)
                data = run.data.tobytes()
                whole = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                plain = (h[2] % 100 >= plain_percent) | np.array([not t or any(m in t for m in marks) for t in whole], bool)
                forms = np.where(plain, "plain", np.where(h[3] % 100 < suffix_first_percent, "spm", "psm")).tolist()
                parts = zip(whole, forms, (first - starts).tolist(), (second - starts).tolist())
                outputs = pa.array([rearranged(*part) for part in parts], pa.large_binary())
                columns = {
                    "id": batch.column("id").slice(run.first, run.last - run.first),
                    "n": pa.array(n),
                    "form": pa.array(forms),
                    "prefix_units": pa.array(cuts[0], mask=plain),
                    "middle_units": pa.array(cuts[1] - cuts[0], mask=plain),
                    "output": outputs.cast(pa.large_string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return examples


def infill_examples(
    df: DataFrame, id: str = "doc_id", unit: str = "char", plain_percent: int = 90, suffix_first_percent: int = 20, seed: int = 1
) -> DataFrame:
    """Cut every text at two random places and put the middle part last.

    Returns each row's ``id`` with ``n`` (units in the text), ``form``, ``prefix_units``,
    ``middle_units`` and ``output``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) for ``suffix_first_percent`` of those, or ``plain`` (left as it is) for texts that
    are empty, null or hold a mark themselves and for all but ``plain_percent`` of the rest. A ``unit``
    is a character (code point), a word or a line; cuts fall where one begins.

    The cuts depend on ``seed`` and the id alone, so equal ids are cut at the same draws; a null id
    counts as empty text. A null text gives empty output. Other columns are not kept.
    """
    draws = [draw.alias(f"draw{i}") for i, draw in enumerate(_draws(F.col(id), seed))]
    rows = df.select(F.col(id).alias("id"), "text", *draws)
    made = rows.mapInArrow(_cut(unit, plain_percent, suffix_first_percent), f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")
    return made.withColumnRenamed("id", id)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    opening = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    middle = F.substring_index(output, MIDDLE, -1)

    def between(start: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), MIDDLE, 1)

    psm = F.concat(F.substring_index(opening, SUFFIX, 1), middle, between(SUFFIX))
    spm = F.concat(between(PREFIX), middle, F.substring_index(opening, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
