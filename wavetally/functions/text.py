"""SQL expressions for text normalisation and number formatting."""

from __future__ import annotations

from wavetally.functions.sql import literal, bind_x

# Editorial annotations that are removed or replaced before a note is published.
REVIEW_MARK = "★"
INTERNAL_PHRASE = "reviewer to confirm"
PUBLIC_PHRASE = "to be confirmed"

DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER = r"\A-?[0-9]+(\.0+)?\z"

_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def nfc(text: str) -> str:
    """Normalise text to Unicode NFC using the ICU library bundled with Spark.

    ASCII text is already normalised and skips the call. Spark only allows ``reflect`` in projections
    and filters, so normalise before joining or grouping.
    """
    normalized = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"
    return f"if(octet_length({text}) > length({text}), {normalized}, {text})"


def blank_to_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that matches text against a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def strip_white_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return f"regexp_replace({text}, {literal(_OUTER_WHITE_SPACE)}, '')"


def drop_review_marks(text: str) -> str:
    """Remove the marks editors use to flag unresolved issues."""
    return f"replace({text}, {literal(REVIEW_MARK)}, '')"


def sanitize_note(text: str) -> str:
    """Clean an editor's note for publication, returning null if the result is empty or ``nan``."""
    cleaned = f"replace({drop_review_marks(text)}, {literal(INTERNAL_PHRASE)}, {literal(PUBLIC_PHRASE)})"
    return blank_to_null(f"nullif({strip_white_space(cleaned)}, 'nan')")


def fits_bigint(value: str) -> str:
    """Build a predicate that checks whether a double is an integer in the signed 64-bit range."""
    return (
        f"({value} = rint({value}) AND {value} >= {-(2**63)}D AND {value} < {2**63}D)"
    )


def number_to_text(value: str) -> str:
    """Format a double at full precision, with no exponent and no decimal point for integers. NaN becomes null."""
    uses_plain_notation = (
        "(abs(x) >= 1e-3D AND abs(x) < 1e7D) OR abs(x) = double('inf')"
    )
    decimal_text = f"if({uses_plain_notation}, string(x), format_number(x, '{_FULL_PRECISION_FORMAT}'))"
    return f"""CASE
        WHEN {fits_bigint(value)} THEN string(bigint({value}))
        WHEN {value} <= double('inf') THEN {bind_x(value, decimal_text)}
    END"""
