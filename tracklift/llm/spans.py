"""Column expressions for replacing detected spans in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from tracklift.functions.basics import ColumnOrName, as_column, make_struct

# Slicing UTF-8 rescans the text from the start for every span. A fixed-width encoding allows direct byte offsets.
FIXED_WIDTH, CHARACTER_BYTES = "UTF-32", 4

# Decoding strips one leading BOM. Prepend one to each slice so that BOMs in the original text are preserved.
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def replace_spans(
    text: ColumnOrName, spans: ColumnOrName, replacement: str = ""
) -> Column:
    """Replace each span of ``text`` with ``replacement`` (``start`` and ``end`` in code points, end exclusive).

    Spans may be unsorted, and overlapping or adjacent spans are merged. The text is unchanged if ``spans`` is empty
    or null. Runtime scales with the text length, regardless of the number of spans.
    """
    text, spans = as_column(text), as_column(spans)
    # With starts and ends sorted independently, uncovered gaps lie between the n-th end and the (n+1)-th start.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(-1))
    gap_ends = array_append(sort_array(spans["start"]), length(text) + 1)
    gaps = zip_with(
        gap_starts, gap_ends, lambda start, end: make_struct(start=start, end=end)
    )

    def rebuild_text(encoded_text: Column) -> Column:
        segments = transform(
            F.filter(gaps, lambda gap: gap["start"] < gap["end"]),
            lambda gap: _decode_slice(encoded_text, gap),
        )
        return array_join(segments, replacement)

    # Bind the encoded text to a lambda argument so it is evaluated once rather than once per gap.
    return when(
        size(spans) > 0, transform(array(encode(text, FIXED_WIDTH)), rebuild_text)[0]
    ).otherwise(text)


def _decode_slice(encoded_text: Column, gap: Column) -> Column:
    start_byte = greatest(gap["start"], lit(0)) * CHARACTER_BYTES
    slice_bytes = substring(
        encoded_text,
        (start_byte + 1).cast("int"),
        (gap["end"] * CHARACTER_BYTES - start_byte).cast("int"),
    )
    return decode(concat(lit(BYTE_ORDER_MARK), slice_bytes), FIXED_WIDTH)
