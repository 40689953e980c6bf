"""Voters are labeling functions: simple, possibly noisy rules that label a text toxic or clean, or abstain."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wavetally.llm.batches import map_rows, find_run_starts, iter_column_slices
from wavetally.llm.toxicity.terms import (
    STEM_LENGTHS,
    TokenizedTexts,
    select_predictive_terms,
)
from wavetally.sources.small import fetch_rows

CLEAN, ABSTAIN, TOXIC = 0, 1, 2

# A term qualifies for a lexicon only if at least this fraction of the labelled texts containing it are toxic.
MIN_LEXICON_PRECISION = 0.8

# Minimum fraction of a text's words that must match a lexicon to count as dense rather than incidental usage.
DENSE_USAGE_THRESHOLD = 0.005

_TERM_SCHEMA = pa.schema({"term": pa.string()})


@dataclass(frozen=True)
class LexiconVoter:
    """Votes toxic if its terms match at least ``min_hits`` times and at least ``min_share`` of a text's words.

    Votes ``otherwise`` if nothing matches, and abstains if there are matches but too few.
    """

    name: str
    terms: tuple[str, ...]
    otherwise: int = ABSTAIN
    min_hits: int = 1
    min_share: float = 0.0

    def __post_init__(self) -> None:
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"Stems must have {STEM_LENGTHS[0]} to {STEM_LENGTHS[-1]} characters"
            )

    def vote(self, texts: TokenizedTexts) -> np.ndarray:
        rows, _, counts = texts.count(pa.array(self.terms, pa.string()))
        hits = np.bincount(rows, counts, len(texts))
        meets_threshold = hits >= np.maximum(
            self.min_hits, self.min_share * texts.n_words
        )
        return np.select([meets_threshold, hits == 0], [TOXIC, self.otherwise], ABSTAIN)


@dataclass(frozen=True)
class PatternVoter:
    """Votes ``verdict`` if a case-insensitive RE2 pattern matches anywhere in the text, and abstains otherwise."""

    name: str
    pattern: str
    verdict: int = TOXIC

    def vote(self, texts: TokenizedTexts) -> np.ndarray:
        has_match = pc.match_substring_regex(
            texts.original, self.pattern, ignore_case=True
        )
        return np.where(has_match, self.verdict, ABSTAIN)


Voter = LexiconVoter | PatternVoter

# Common abusive terms, grouped by category and language.
SEED_LEXICONS = {
    "name_calling": "idiot idiots moron morons imbecile cretin loser losers jerk dimwit halfwit clown",
    "belittling": "stupid dumb pathetic worthless brainless braindead incompetent spineless",
    "disgust": "disgusting scum scumbag vermin filth trash vile repulsive subhuman",
    "profanity": "fuck fuck* shit bullshit asshole bastard bitch dickhead wanker",
    "german": "vollidiot dummkopf trottel arschloch abschaum mistkerl schwachkopf versager",
    "french": "abruti connard connasse crétin salaud ordure imbécile minable",
    "spanish": "idiota imbécil estúpido gilipollas cabrón escoria pendejo asqueroso",
}

SEED_VOTERS: tuple[Voter, ...] = (
    *(
        LexiconVoter(name, tuple(terms.split()))
        for name, terms in SEED_LEXICONS.items()
    ),
    LexiconVoter(
        "repeated_abuse", tuple(" ".join(SEED_LEXICONS.values()).split()), CLEAN, 2
    ),
    PatternVoter(
        "personal_attack",
        r"\byou('re| are)? (such )?(an? )?(idiot|moron|loser|fool|joke|disgrace)\b",
    ),
    PatternVoter(
        "dismissal", r"\b(shut up|go to hell|get lost|drop dead|nobody likes you)\b"
    ),
    PatternVoter("threat", r"\b(i('ll| will) (kill|hurt|destroy) you|kill yourself)\b"),
    PatternVoter(
        "masked_profanity", r"\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!]ot)"
    ),
    PatternVoter(
        "courtesy", r"\b(thank you|please|kind regards|danke|merci|gracias)\b", CLEAN
    ),
)


def induce_voters(labelled: DataFrame, max_terms: int) -> list[LexiconVoter]:
    """Learn word, stem and combined lexicons from ``labelled`` (text, toxic), and build two voters for each.

    Select the most predictive word and stem in each toxic text, and keep terms selected at least twice. This
    excludes rare words that only appear in duplicates of a toxic text, since a stronger term outranks them.
    """
    candidates = select_predictive_terms(
        labelled.select("text", "toxic"), max_terms, MIN_LEXICON_PRECISION
    )
    top_terms = map_rows(
        labelled.where("toxic > 0.5").select("text"),
        partial(_select_top_terms, candidates),
        _TERM_SCHEMA,
    )
    term_rows = fetch_rows(
        top_terms.groupBy("term").count().where("count > 1"), "lexicon terms", max_terms
    )
    return build_lexicon_voters(sorted(row["term"] for row in term_rows))


def build_lexicon_voters(terms: list[str]) -> list[LexiconVoter]:
    """Build an any-match voter and a dense-usage voter for each non-empty lexicon: words, stems and all ``terms``."""
    stems = [term for term in terms if term.endswith("*")]
    lexicons = {
        "words": [term for term in terms if not term.endswith("*")],
        "stems": stems,
        "terms": terms,
    }
    return [
        LexiconVoter(f"{usage}_learned_{kind}", tuple(lexicon), CLEAN, *thresholds)
        for kind, lexicon in lexicons.items()
        for usage, thresholds in (("any", ()), ("dense", (2, DENSE_USAGE_THRESHOLD)))
        if lexicon
    ]


def _select_top_terms(
    candidates: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_stem = pc.ends_with(candidates, "*").to_numpy(zero_copy_only=False)
    for batch in batches:
        for row_slice in iter_column_slices(batch["text"]):
            rows, columns, _ = TokenizedTexts(batch["text"][row_slice]).count(
                candidates
            )
            group_keys = 2 * rows + is_stem[columns]
            order = np.lexsort((columns, group_keys))
            yield pa.record_batch(
                [candidates.take(columns[order[find_run_starts(group_keys[order])]])],
                _TERM_SCHEMA,
            )
