"""Detect overlap between training documents and a benchmark using winnowing.

Both sides hash their word k-grams and keep the minimum hash in each window. The selection depends only
on the words in the window, so identical windows produce the same fingerprint and no overlap of at least
one full window is missed. Only about 2/7 of the k-grams reach the join. Each fingerprint hit is then
expanded to the candidate windows that contain it, which are verified by exact match.

Many benchmark items may share a window, such as an instruction prefix, so documents are joined to distinct
windows only. Windows with the same items form a group, and item lists are built once per set of groups.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import with_columns, aliased_columns
from wavetally.llm.columns import (
    ascii_lower,
    join_lookup,
    broadcast_if_small,
    document_key,
    broadcast_or_salted_join,
    text_or_empty,
)
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually
# because the JVM matches such a character class with a lookup table, several times faster than ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 5,
    describe_items: Callable[[Column], dict[str, Column]] = lambda item_ids: {
        "item_ids": item_ids
    },
) -> DataFrame:
    """Annotate ``documents`` (doc_id, text) with their overlap with ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching
    is ASCII case-insensitive. A document word counts as a hit if it falls within a matching window.
    ``gram_words`` trades fingerprint count against false positive candidates and does not affect the results.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets, end-exclusive), ``item_ids``
    (sorted) and ``contaminated``. Null and empty texts have no words, and an empty benchmark matches
    nothing. Rows with null or duplicate ids are each evaluated on their own text. Duplicate items count
    once, and items with a null id produce hits but are not listed. Text is never truncated. Output
    columns overwrite input columns of the same name, and empty input produces empty output.

    Use ``describe_items`` to replace long ``item_ids`` arrays with more compact summary columns.
    """
    matches, item_windows = _find_matches(
        documents, benchmark, window_words, gram_words
    )
    match_summary = pin(_summarize_matches(matches))
    group_items = (
        item_windows.join(_window_groups(item_windows), "window")
        .select("group", "item_id")
        .distinct()
    )
    group_sets = (
        match_summary.select(F.col("groups").alias("key"))
        .distinct()
        .withColumn("group", F.explode("key"))
    )
    item_lists = (
        group_sets.join(group_items, "group")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    item_columns = describe_items(F.col("item_ids"))
    item_lookup = broadcast_if_small(
        pin(item_lists.withColumns(item_columns).select("key", *item_columns))
    )
    match_summary = pin(
        join_lookup(match_summary, F.col("groups"), item_lookup).drop("groups")
    )

    # Count words before the join so the text column can be pruned when callers only select the metrics.
    with_word_counts = documents.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )
    annotated = join_lookup(
        with_word_counts, document_key(), broadcast_if_small(match_summary)
    )
    item_defaults = describe_items(
        F.array().cast(item_lists.schema["item_ids"].dataType)
    )
    defaults = {"n_hit": F.lit(0), "hit_spans": F.array(), **item_defaults}
    filled_columns = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return annotated.withColumns(
        {**filled_columns, "contaminated": F.col("n_hit").isNotNull()}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag, leaving the rest unchanged."""
    matches, _ = _find_matches(documents, benchmark, window_words, gram_words)
    contaminated_keys = broadcast_if_small(pin(matches.select("key").distinct()))
    return documents.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document spans (one row per ``place``) that match a benchmark window, and each item's windows."""
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word")
    items = with_columns(
        _with_words(benchmark.select("item_id", "text")),
        length=f"least(size(words), {window_words})",
    )
    items = pin(items).where("length > 0")
    lengths = [
        row["length"]
        for row in fetch_rows(items.select("length").distinct(), "window lengths")
    ]
    gram_size_by_length = {
        length: min(length, gram_words) for length in lengths or [window_words]
    }

    keyed_documents = documents.select(document_key().alias("key"), "text")
    benchmark_fingerprints = pin(
        winnow(items.select("words"), gram_size_by_length)
        .select("fingerprint")
        .distinct()
    )
    hits = broadcast_or_salted_join(
        winnow(_with_words(keyed_documents), gram_size_by_length),
        benchmark_fingerprints,
        "fingerprint",
        "semi",
    )

    candidates = _with_words(
        keyed_documents.join(broadcast_if_small(pin(_extend(hits, gram_words))), "key")
    )
    all_spans = (
        "transform(sequence(0, size(words) - length), start -> struct(start, length))"
    )
    item_windows = pin(
        _explode_windows(with_columns(items, places=all_spans), "item_id")
        .select("item_id", "window")
        .distinct()
    )
    return (
        broadcast_or_salted_join(
            _explode_windows(candidates, "key"),
            pin(_window_groups(item_windows)),
            "window",
        ),
        item_windows,
    )


def _window_groups(item_windows: DataFrame) -> DataFrame:
    """Return one row per distinct window, with a 128-bit hash of its set of item ids as ``group``."""
    hash_halves = (
        f"bit_xor(xxhash64({seed}, item_id)) AS half_{seed}" for seed in (1, 2)
    )
    return item_windows.groupBy("window").agg(
        *aliased_columns(group=f"struct({', '.join(hash_halves)})")
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words",
        F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0),
    ).drop("text")


def winnow(df: DataFrame, gram_size_by_length: Mapping[int, int]) -> DataFrame:
    """Replace the ``words`` column with one row per selected k-gram: ``length``, ``position`` and ``fingerprint``.

    For each window length and its k-gram size, selects the k-gram with the minimum hash in every window.
    Ties are broken by the leftmost position.
    """
    passthrough_columns = [name for name in df.columns if name != "words"]
    fingerprint_exprs = []
    for length, gram_words in gram_size_by_length.items():
        grams_column = f"grams_{length}"
        minima_column = f"picks_{length}"
        df = _reduce_sliding_windows(
            with_columns(df, **{grams_column: "words"}),
            grams_column,
            gram_words,
            "xxhash64",
        )
        # Pack the position into the low 32 bits so it can be recovered from the minimum value.
        df = with_columns(
            df,
            **{
                minima_column: f"transform({grams_column}, (gram, at) -> shiftleft(xxhash64(gram), 32) | at)"
            },
        )
        df = _reduce_sliding_windows(
            df, minima_column, length - gram_words + 1, "least"
        )
        position = "int(pick & 2147483647)"
        fingerprint_exprs.append(
            f"""transform(array_distinct({minima_column}), pick -> struct(
                {length} AS length, {position} AS position,
                xxhash64({length}, {grams_column}[{position}]) AS fingerprint))"""
        )
    return df.selectExpr(
        *passthrough_columns, f"inline(concat({', '.join(fingerprint_exprs)}))"
    )


def _reduce_sliding_windows(
    df: DataFrame, column: str, width: int, reducer: str
) -> DataFrame:
    """Reduce each sliding window of ``width`` array elements, doubling the covered width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        count = f"greatest(size({column}) - {step}, 0)"
        slices = f"slice({column}, 1, {count}), slice({column}, {step + 1}, {count})"
        df = with_columns(
            df, **{column: f"zip_with({slices}, (one, other) -> {reducer}(one, other))"}
        )
        current_width += step
    return df


def _extend(hits: DataFrame, gram_words: int) -> DataFrame:
    """Collect the spans of all windows containing a fingerprint hit into ``places``, one row per document."""
    min_start = f"greatest(position - greatest(length - {gram_words}, 0), 0)"
    candidate_spans = hits.selectExpr(
        "key", f"explode(sequence({min_start}, position)) AS start", "length"
    )
    return candidate_spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )


def _explode_windows(df: DataFrame, id_column: str) -> DataFrame:
    """Explode ``places`` into one row per window with its text, skipping spans that run past the end of ``words``."""
    positions = "sequence(place.start, place.start + place.length - 1)"
    return df.selectExpr(
        id_column,
        f"""inline(transform(
            filter(places, place -> place.start + place.length <= size(words)),
            place -> struct(place, array_join(transform({positions}, at -> words[at]), ' ') AS window)))""",
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        places="collect_set(place)", groups="sort_array(collect_set(`group`))"
    )
    document_matches = matches.groupBy("key").agg(*aggregations)
    hit_positions = "transform(places, place -> sequence(place.start, place.start + place.length - 1))"
    return with_columns(
        document_matches, hit=f"sort_array(array_distinct(flatten({hit_positions})))"
    ).selectExpr(
        "key",
        "bigint(size(hit)) AS n_hit",
        """zip_with(
            filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1),
            filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1),
            (start, last) -> struct(start, last + 1 AS end)) AS hit_spans""",
        "groups",
    )
