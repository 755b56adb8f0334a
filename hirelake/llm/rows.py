"""Run a Python function over the texts of a DataFrame, batch by batch.

Each input row travels as one struct, so any extra columns, whatever their
names, come back untouched beside the function's own results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts handed to a function at once add up to about this many bytes, so the
# memory of a task follows the longest text and not the Arrow batch size.
SLICE_BYTES = 1_000_000


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into row ranges of about ``limit`` bytes; a longer text stands alone."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        n = n or 0
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(column):
        yield start, len(column)


def with_results(docs: DataFrame, text: str, fields: T.StructType,
                 make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Rows ``(document, result)``: every input row as a struct, and what a function says of its text.

    ``make`` is called once per task and returns a function from a string
    array to one Arrow array per field of ``fields``.
    """
    source = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    position = docs.columns.index(text)
    out = T.StructType([source.schema["document"], T.StructField("result", fields)])
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            documents = batch.column(0)
            texts = documents.field(position)
            for start, end in text_slices(texts):
                results = function(texts.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [documents.slice(start, end - start), pa.StructArray.from_arrays(results, names)],
                    ["document", "result"])

    return source.mapInArrow(run, out)
