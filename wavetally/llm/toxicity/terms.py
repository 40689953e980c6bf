"""Extract terms from text: lowercase words and their prefix stems, written as ``idio*``.

A stem matches every longer word with that prefix, which covers inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.batches import map_rows, find_run_starts, iter_column_slices
from wavetally.sources.small import collect_as_arrow

STEM_LENGTHS = range(4, 9)

# Term presence saturates at one occurrence per this many words. Long texts contain many terms by chance.
PASSAGE_WORDS = 100

# Z-score for the Wilson lower bound on a term's precision.
_CONFIDENCE_Z = 2.0

_TERM_WEIGHT_SCHEMA = pa.schema(
    {"term": pa.string(), "presence": pa.float64(), "toxic": pa.float64()}
)
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def _get_term_prefixes(terms: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(terms, 0, STEM_LENGTHS[0])


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems at each stem length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_pairs(rows: np.ndarray, columns: pa.Array) -> np.ndarray:
    """Return the distinct (row, column) pairs and their counts, skipping null columns."""
    keys = rows << 32 | columns.fill_null(-1).to_numpy()
    keys = np.sort(keys[keys >= 0])
    starts = find_run_starts(keys)
    return np.stack(
        [
            keys[starts] >> 32,
            keys[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(keys)),
        ]
    )


class TokenizedTexts:
    """A batch of texts, split into words once and shared by all consumers."""

    def __init__(self, texts: pa.Array) -> None:
        self.original = texts
        # Split on ASCII delimiters first, which is fast, then apply Unicode rules only to the distinct parts.
        normalized = [
            text.translate(_ASCII_NORMALIZATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        parts_by_text = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        parts = parts_by_text.flatten().dictionary_encode()
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(parts.dictionary), r"[^\pL\pM\pN]", " "
        )
        words_by_part = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
        self._words = words_by_part.flatten()
        self._heads = _get_term_prefixes(self._words).dictionary_encode()
        word_indices = pa.ListArray.from_arrays(
            words_by_part.offsets, np.arange(len(self._words))
        ).take(parts.indices)

        self.n_words = np.diff(
            word_indices.offsets.take(parts_by_text.offsets).to_numpy()
        )
        # For each word occurrence, store the index of its text and its index into self._words.
        self._rows = np.repeat(np.arange(len(texts)), self.n_words)
        self._places = word_indices.values.to_numpy()

    def __len__(self) -> int:
        return len(self.original)

    def count(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the document-term matrix for ``vocabulary`` in sparse COO format: rows, columns and counts."""
        # Most words share no prefix with any vocabulary term, so filter them out before extracting stems.
        is_known_prefix = pc.is_in(
            self._heads.dictionary, _get_term_prefixes(vocabulary)
        )
        may_match = is_known_prefix.take(self._heads.indices).to_numpy(
            zero_copy_only=False
        )
        positions = np.flatnonzero(may_match.take(self._places))
        rows = self._rows[positions]
        word_indices = (may_match.cumsum() - 1)[self._places[positions]]
        matches = (
            pc.index_in(terms, vocabulary)
            for terms in _extract_terms(self._words.filter(may_match))
        )
        return np.hstack(
            [
                _count_pairs(rows, term_indices.take(word_indices))
                for term_indices in matches
            ]
        )

    def per_passage(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Normalize counts for the texts in ``rows`` to ``PASSAGE_WORDS`` words. Shorter texts are not scaled."""
        return counts * PASSAGE_WORDS / np.maximum(self.n_words[rows], PASSAGE_WORDS)

    def weigh_terms(self, toxicity: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each term's total presence across the texts, both unweighted and weighted by ``toxicity``."""
        for word_terms in _extract_terms(self._words):
            terms = word_terms.dictionary_encode()
            rows, columns, counts = _count_pairs(
                self._rows, terms.indices.take(self._places)
            )
            presence = np.minimum(self.per_passage(rows, counts), 1)
            sums = (
                np.bincount(columns, weights).astype(float)
                for weights in (presence, presence * toxicity[rows])
            )
            yield pa.record_batch([terms.dictionary, *sums], _TERM_WEIGHT_SCHEMA)


ToxicityScorer = Callable[[TokenizedTexts], np.ndarray]


def _compute_term_weights(
    judge: ToxicityScorer | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_column_slices(batch["text"]):
            texts = TokenizedTexts(batch["text"][row_slice])
            yield from texts.weigh_terms(
                judge(texts) if judge else batch["toxic"][row_slice].to_numpy()
            )


def select_predictive_terms(
    texts: DataFrame,
    max_terms: int,
    min_precision: float,
    judge: ToxicityScorer | None = None,
) -> pa.Array:
    """Return the terms that predict toxicity across ``texts``, in descending order of confidence.

    Each ``text`` gets a toxicity score from 0 to 1 from ``judge`` if given, otherwise from the ``toxic`` column.
    A term must occur in more than one toxic text, and at least ``min_precision`` of its presence must be in
    toxic texts. Terms are ranked by the Wilson lower bound of that precision. The result is never truncated;
    an error is raised if more than ``max_terms`` terms qualify.
    """
    by_term = map_rows(
        texts, partial(_compute_term_weights, judge), _TERM_WEIGHT_SCHEMA
    ).groupBy("term")
    # Round so that floating-point summation order does not affect term selection or ranking.
    totals = by_term.agg(
        *(F.round(F.sum(name), 4).alias(name) for name in ("presence", "toxic"))
    )
    presence = F.col("presence")
    toxic = F.least("toxic", "presence")
    margin = _CONFIDENCE_Z * F.sqrt(
        toxic * (presence - toxic) / presence + _CONFIDENCE_Z**2 / 4
    )
    lower_bound = (toxic + _CONFIDENCE_Z**2 / 2 - margin) / (
        presence + _CONFIDENCE_Z**2
    )
    selected = totals.where((toxic > 1.5) & (toxic >= min_precision * presence)).select(
        "term", lower_bound.alias("bound")
    )
    ranked = collect_as_arrow(selected, "telling terms", max_terms).sort_by(
        [("bound", "descending"), ("term", "ascending")]
    )
    return ranked["term"].cast(pa.string()).combine_chunks()
