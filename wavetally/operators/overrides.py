"""Overrides for off-scale and positive codes, which the catalog can only infer from labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wavetally.frames import with_columns
from wavetally.functions.sql import array_of, literal


@dataclass(frozen=True)
class ScaleOverrides:
    """Overrides keyed by indicator ID. Empty overrides and IDs missing from the catalog are ignored.

    An ``off_scale`` code, such as one labelled "no idea", is treated as unlabelled in every wave. It is
    excluded from the scale range, and answers with it become missing. Other indicators on the same variable
    are not affected. A ``positive`` code replaces the one inferred from a binary indicator's labels.
    """

    off_scale: Mapping[str, Collection[float]] = field(default_factory=dict)
    positive: Mapping[str, float] = field(default_factory=dict)

    def codes_off_scale(self, indicator_id: str) -> tuple[float, ...]:
        return tuple(sorted(map(float, self.off_scale.get(indicator_id, ()))))

    def narrow_options(
        self, indicators: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Remove off-scale codes from the option arrays in ``columns``."""
        if not self.off_scale:
            return indicators
        code_arrays = {
            name: array_of(map(literal, self.codes_off_scale(name)))
            for name in self.off_scale
        }
        is_on_scale = f"NOT array_contains(CAST({_case_by_indicator(code_arrays, 'array()')} AS ARRAY<DOUBLE>), option.code)"
        return with_columns(
            indicators,
            **{
                column: f"filter({column}, option -> {is_on_scale})"
                for column in columns
            },
        )

    def fix_positive_codes(self, indicators: DataFrame) -> DataFrame:
        """Replace ``positive_code`` for binary indicators that have an override."""
        if not self.positive:
            return indicators
        code_expr = _case_by_indicator(
            {name: literal(float(code)) for name, code in self.positive.items()},
            "positive_code",
        )
        return with_columns(
            indicators,
            positive_code=f"if(stat_type = 'binary', {code_expr}, positive_code)",
        )


NO_OVERRIDES = ScaleOverrides()


def _case_by_indicator(expressions: Mapping[str, str], default: str) -> str:
    cases = " ".join(
        f"WHEN {literal(name)} THEN {expression}"
        for name, expression in expressions.items()
    )
    return f"CASE indicator_id {cases} ELSE {default} END"
