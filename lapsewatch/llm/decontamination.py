"""Finding and removing benchmark passages in training text, with built-in functions only.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case, so that
case and punctuation hide nothing. A *window* is ``window_words`` consecutive words of a benchmark
item, or the whole item if it has fewer; an item without words has none.

Neighbouring windows of a document overlap, so a *run* of them has a few words in common, its
*anchor*. If no benchmark window holds the anchor, no window of the run can be a hit. The hashes of
the benchmark's anchors and windows are broadcast. As the scan passes, it looks up one anchor per
run, then the windows of the runs that remain, and verifies each hit word by word. Only hits and one
row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.llm.columns import (
    ascii_lower,
    let,
    merge_spans,
    row_key,
    span,
    text_or_empty,
)
from lapsewatch.operators.layout import broadcast_if_small
from lapsewatch.sources.workspace import materialize_to_parquet

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 * 2**20

# The ASCII characters that are neither letters nor digits. Java looks up characters that are listed
# one by one in a table, which is several times faster than trying ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# What a window and its anchors take in hash tables beside its letters: in all, and for each word.
_WINDOW_BYTES, _WORD_BYTES = 96, 16


def _split_words() -> Column:
    """The words as they are spelled. Only those that get compared are put in lower case."""
    return array_remove(F.split(text_or_empty(), f"[{_SEPARATORS}]+"), "").alias(
        "words"
    )


def _normalize_phrase(words: Column) -> Column:
    """``words`` joined by spaces, with A-Z in lower case. On pure ASCII, ``lower`` is faster."""
    joined = concat_ws(" ", words)
    is_ascii = F.length(joined) == octet_length(joined)
    return when(is_ascii, lower(joined)).otherwise(ascii_lower(joined))


def _run_shape(length: Column) -> tuple[Column, Column]:
    """How many windows of ``length`` words make a run, and how many words they all share.

    A third of a window is rare in unrelated text, and still leaves long runs.
    """
    anchor_words = ceil(length / 3).cast("int")
    return length - anchor_words + 1, anchor_words


def _anchor_hashes(windows: DataFrame) -> DataFrame:
    """Every ``anchor_hash`` that a run can have if one of ``windows`` is among its own."""
    split = windows.select(F.split("window", " ").alias("words"))
    run_windows, anchor_words = _run_shape(F.size("words"))
    places = split.withColumn("start", explode(sequence(lit(1), run_windows)))
    anchor = concat_ws(" ", F.slice("words", "start", anchor_words))
    return places.select(xxhash64(anchor).alias("anchor_hash")).distinct()


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """The windows of each item, their anchors, and the lengths that occur.

    Windows that weigh more than ``broadcast_bytes`` together are joined by a shuffle instead.
    """
    items = benchmark.select("item_id", _split_words())
    last = greatest(F.size("words") - window_words + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last)))
    window = _normalize_phrase(F.slice("words", "start", window_words)).alias("window")
    windows = starts.select("item_id", window).filter(col("window") != "").distinct()
    stored = materialize_to_parquet(
        windows.withColumn("window_hash", xxhash64("window")), "windows"
    )
    anchors = _anchor_hashes(stored)

    length = F.size(F.split("window", " "))
    letters = octet_length("window") - (length - 1)
    weight = F.sum(letters + length * _WORD_BYTES + _WINDOW_BYTES)
    size, lengths = stored.agg(weight, collect_set(length)).first()
    if (size or 0) <= broadcast_bytes:
        stored = broadcast(stored)
        anchors = broadcast(anchors)
    return stored, anchors, sorted(lengths) or [window_words]


def _candidate_windows(
    docs: DataFrame, anchors: DataFrame, lengths: list[int]
) -> DataFrame:
    """The ``start``, ``length`` and words ``seen`` of each window in a run with a known anchor.

    A negative start is no window. It carries documents without hits into the result.
    """
    first, start, length, n_words = map(col, ("first", "start", "length", "n_words"))
    run_windows, anchor_words = _run_shape(length)
    firsts = sequence(
        -run_windows, greatest(F.size("words") - length, lit(-1)), run_windows
    )
    places = docs.select(row_key(), _split_words()).withColumn(
        "length", explode(lit(lengths))
    )
    skipped = greatest(first, lit(0))
    anchor = _normalize_phrase(F.slice("words", skipped + run_windows, anchor_words))
    runs = places.withColumn("first", explode(firsts)).select(
        "key",
        F.size("words").alias("n_words"),
        "first",
        "length",
        xxhash64(anchor).alias("own_anchor"),
        F.slice("words", skipped + 1, run_windows + length - 1).alias("words"),
    )

    looked_up = runs.join(anchors, col("own_anchor") == col("anchor_hash"), "left")
    kept = looked_up.filter((first < 0) | col("anchor_hash").isNotNull())
    lowered = kept.withColumn("words", F.split(_normalize_phrase(col("words")), " "))
    last = when(first < 0, first).otherwise(
        least(first + run_windows - 1, n_words - length)
    )
    starts = lowered.withColumn("start", explode(sequence(first, last)))
    seen = when(start >= 0, concat_ws(" ", F.slice("words", start - first + 1, length)))
    return starts.select("key", "n_words", "start", "length", seen.alias("seen"))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Per ``key``: ``copies``, ``n_words``, ``spans`` and ``item_ids``."""
    windows, anchors, lengths = _benchmark_windows(
        benchmark, window_words, broadcast_bytes
    )
    start, length = col("start"), col("length")
    scanned = _candidate_windows(docs, anchors, lengths)

    looked_up = scanned.join(windows, xxhash64("seen") == col("window_hash"), "left")
    verified = looked_up.filter((start < 0) | (col("seen") == col("window")))
    found = verified.groupBy("key", "n_words").agg(
        count_if((start < 0) & (length == lengths[0])).cast("int").alias("copies"),
        sort_array(collect_set(when(start >= 0, span(start, start + length)))).alias(
            "spans"
        ),
        sort_array(collect_set(when(start >= 0, col("item_id")))).alias("item_ids"),
    )
    return found.withColumn("spans", merge_spans(col("spans")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per input row: ``doc_id``, ``n_words``, ``spans`` and ``item_ids``.

    ``spans`` are the maximal runs of words inside some window, counted from 0 and without their
    end. ``item_ids`` lists the items with a window in the text, each once; an item without an id
    hits words but is not listed. A null text has no words, and an empty benchmark hits nothing.
    """
    found = _match_benchmark(docs, benchmark, window_words, broadcast_bytes)
    rows = found.withColumn("copies", explode(sequence(lit(1), "copies")))
    return rows.select("key.doc_id", "n_words", "spans", "item_ids")


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    found = _match_benchmark(docs, benchmark, window_words, BROADCAST_BYTES)
    return materialize_to_parquet(
        found.filter(F.size("spans") > 0).select("key", "spans"), "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows that hold no benchmark window, with all their columns."""
    hit = broadcast_if_small(
        _find_contaminated_spans(docs, benchmark, window_words).select("key")
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    return rows.join(hit, "key", "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows and columns, with each hit word cut from ``text`` along with what precedes it."""
    rows = docs.select(row_key(), struct("*").alias("row"))
    rows = rows.join(
        _find_contaminated_spans(docs, benchmark, window_words), "key", "left"
    )
    word_or_tail = lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]+|[{_SEPARATORS}]+")

    def between_spans(parts: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", F.size(parts))
        return zip_with(
            starts, ends, lambda first, end: F.slice(parts, first + 1, end - first)
        )

    kept = let(regexp_extract_all("row.text", word_or_tail, 0), between_spans)
    cleaned = col("row").withField("text", array_join(flatten(kept), ""))
    row = when(col("spans").isNull(), col("row")).otherwise(cleaned)
    return rows.select(row.alias("row")).select("row.*")
