"""Adding columns computed from a text column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Text handed to Python code at once; a longer single text still comes whole.
SLICE_BYTES = 1 << 20
# Text whose counts are added up before they are shuffled.
COUNTED_BYTES = 8 << 20

TextColumns = Callable[[list[bytes]], list[pa.Array]]


def slices(batch: pa.RecordBatch, text: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts add up to about ``max_bytes``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null as the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def add_text_columns(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    start: Callable[[], TextColumns],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with ``fields`` computed from column ``text``, and without the columns in ``drop``.

    ``start`` runs once per task and returns the function applied to each
    slice of texts. A new column replaces an input column of the same name
    (in any case); all others pass through unchanged, row for row.
    """
    replaced = {f.name.lower() for f in fields} | {name.lower() for name in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]
    names = [f.name for f in kept]
    sent = names if text in names else [*names, text]
    source, place = df.select(*(F.col(f"`{name}`") for name in sent)), sent.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, place):
                columns = compute(utf8_texts(part.column(place)))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], [*names, *(f.name for f in fields)])

    return source.mapInArrow(run, StructType([*kept, *fields]))
