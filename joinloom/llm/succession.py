"""Each document with the text of the one after it.

A window over all rows would bring every text into one task. Here the ids are
cut at quantiles, each stretch of ids goes to one task in order, and the
first document of a stretch is also sent to the stretch before it. Texts are
moved once, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back, in_parts
from joinloom.session import ship_library

ROWS_PER_STRETCH = 20_000
QUANTILE_ERROR = 0.1
TEXTS_AT_ONCE = 500


def with_next_text(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows_per_stretch: int = ROWS_PER_STRETCH
) -> DataFrame:
    """``id, text, next_text``: every document with the text that follows in ascending id order.

    The last document is followed by the first. Null texts count as empty.
    Rows without an id come first; rows with the same id follow one another in a
    fixed order. An empty table gives no rows. Other columns are left out.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    place = F.coalesce("id", F.lit(-(1 << 63)))
    ids = source.select(place.alias("place"))
    facts = ids.agg(F.count("*").alias("rows"), F.min("place").alias("first")).first()
    stretches = max(docs.sparkSession.sparkContext.defaultParallelism, -(-facts["rows"] // rows_per_stretch))
    accuracy = int(stretches / QUANTILE_ERROR)
    cuts = ids.agg(F.percentile_approx("place", [k / stretches for k in range(1, stretches)] or [0.5], accuracy)).first()[0]
    starts = np.array(sorted({facts["first"], *(cuts or [])} - {None}), np.int64)

    @gives_memory_back
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in in_parts(batches, TEXTS_AT_ONCE):
            places = batch.column("place").to_numpy()
            stretch = np.searchsorted(starts, places, "right") - 1
            texts = [pack(text.encode("utf-8", "surrogatepass")) for text in batch.column("text").to_pylist()]
            first = np.flatnonzero(starts[stretch] == places)
            rows = [*range(len(places)), *first.tolist()]
            ids = batch.column("id").take(pa.array(rows, pa.int64()))
            del batch, places
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([stretch, (stretch[first] - 1) % len(starts)]), pa.int32()),
                    pa.array(np.arange(len(rows)) >= len(stretch)),
                    ids,
                    pa.array([texts[row] for row in rows], pa.binary()),
                ],
                ["stretch", "ahead", "id", "packed"],
            )

    @gives_memory_back
    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress

        def documents():
            for batch in in_parts(batches, TEXTS_AT_ONCE):
                columns = [batch.column(c).to_pylist() for c in ("stretch", "ahead", "id", "packed")]
                del batch
                for stretch, ahead, doc_id, packed in zip(*columns, strict=True):
                    yield stretch, ahead, doc_id, unpack(packed).decode("utf-8", "surrogatepass")

        rows, before = [], None
        for here in chain(documents(), [None]):
            if before and not before[1] and here:
                rows.append((before[2], before[3], here[3]))
            if rows and (here is None or len(rows) >= TEXTS_AT_ONCE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)],
                    ["id", "text", "next_text"],
                )
                rows = []
            before = here

    moved = source.select("id", place.alias("place"), "text").mapInArrow(dealt, "stretch int, ahead boolean, id long, packed binary")
    ordered = moved.repartitionById(len(starts) or 1, "stretch").sortWithinPartitions("ahead", F.asc_nulls_first("id"), "packed")
    return ordered.mapInArrow(followed, "id long, text string, next_text string").withColumnRenamed("id", id_column)
