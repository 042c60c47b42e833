"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def from_text(docs: DataFrame, keep: list[str], fields: str,
              compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of ``docs``, then ``fields`` as ``compute`` gives them
    for a batch of the column ``text``."""
    source = docs.select(*keep, *([] if "text" in keep else ["text"]))
    kept = docs.select(*keep).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(source_names.index("text")))
            arrays = [*batch.columns[:len(keep)], *made]
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    source_names = source.columns
    out_names = [*keep, *(f.split(" ")[0] for f in fields.split(", "))]
    return source.mapInArrow(run, schema)


def in_part(doc_id: str, parts: int, part: int) -> Column:
    """Whether crc32 of the id's decimal text falls in ``part`` of ``parts``; a null
    id counts as the empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part
