"""Study metadata: question definitions and the rules for interpreting answers."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wavetally import schemas
from wavetally.config import Wave
from wavetally.functions.sql import is_in
from wavetally.operators import catalog, dimensions
from wavetally.operators.items import Item, derive_items
from wavetally.operators.overrides import NO_OVERRIDES, ScaleOverrides
from wavetally.session import small_table_session
from wavetally.sources.codebook import read_variables
from wavetally.sources.inputs import Sources
from wavetally.sources.sheets import read_cross_sheet, read_link_sheet
from wavetally.sources.small import collect_as_arrow

log = logging.getLogger(__name__)


class Catalog:
    """The materialized in-memory catalog. Its size has been validated, so it is safe to broadcast."""

    def __init__(
        self,
        spark: SparkSession,
        table: pa.Table,
        waves: Sequence[Wave],
        overrides: ScaleOverrides,
    ) -> None:
        self._spark = spark
        self._table = table
        self._waves = waves
        self._overrides = overrides

    @cached_property
    def small(self) -> Catalog:
        """This catalog bound to the Spark session tuned for small tables."""
        return Catalog(
            small_table_session(self._spark), self._table, self._waves, self._overrides
        )

    @cached_property
    def indicators(self) -> DataFrame:
        """The published columns, one row per indicator."""
        return self._frame(schemas.indicator_columns(self._waves))

    @cached_property
    def value_labels(self) -> DataFrame:
        """The answer options for each indicator and wave."""
        options = self._frame(
            ["indicator_id", "origin", *map(catalog.options_column, self._waves)]
        )
        return dimensions.build_value_label_dimension(options, self._waves)

    @cached_property
    def items(self) -> list[Item]:
        """One item per indicator and wave in which it was asked."""
        records = (
            record
            for indicator_items in self._table["items"].to_pylist()
            for record in indicator_items
        )
        return [
            Item(
                **record,
                off_scale=self._overrides.codes_off_scale(record["indicator_id"]),
            )
            for record in records
        ]

    @cached_property
    def repeated_ids(self) -> list[str]:
        """The indicator IDs with duplicate definitions."""
        rows = self._table.select(["indicator_id", "n_definitions"]).to_pylist()
        return sorted(row["indicator_id"] for row in rows if row["n_definitions"] > 1)

    def _frame(self, columns: Sequence[str]) -> DataFrame:
        return self._spark.createDataFrame(self._table.select(columns))


class Definitions:
    """A study's definition tables and the metadata derived solely from them, as lazy DataFrames.

    ``ignored_rules`` lists the kinds of decision rule to exclude for impact analysis.
    """

    def __init__(
        self,
        sources: Sources,
        ignored_rules: Collection[str] = (),
        overrides: ScaleOverrides = NO_OVERRIDES,
    ) -> None:
        self.sources = sources
        self.overrides = overrides
        self.waves = sources.waves
        self._ignored_rules = ignored_rules

    @cached_property
    def small(self) -> Definitions:
        """These definitions bound to the Spark session tuned for small tables.

        Its DataFrames are faster to collect or write, but should not be joined with answer data.
        """
        sources = self.sources.in_session(small_table_session(self.sources.spark))
        return Definitions(sources, self._ignored_rules, self.overrides)

    @cached_property
    def links(self) -> DataFrame:
        return read_link_sheet(self.sources.table("mapping_sheets"), self.waves)

    @cached_property
    def variables(self) -> DataFrame:
        return read_variables(self.sources.table("codebook"))

    @cached_property
    def rules(self) -> DataFrame:
        rules = self.sources.table("decision_rules")
        if self._ignored_rules:
            return rules.where(f"NOT {is_in('kind', self._ignored_rules)}")
        return rules

    @property
    def taxonomy(self) -> DataFrame:
        return self.sources.table("taxonomy")

    @property
    def declared(self) -> DataFrame:
        return self.sources.table("declared_indicators")

    @property
    def code_lists(self) -> DataFrame:
        return self.sources.table("code_lists")

    @property
    def linked(self) -> DataFrame:
        """The classified indicators from the link sheet."""
        classified = catalog.classify_links(self.links, self.taxonomy, self.waves)
        return catalog.settle_definitions(classified, self.rules)

    @cached_property
    def indicators(self) -> DataFrame:
        """The full catalog, including intermediate columns."""
        return catalog.build_catalog(
            self.links,
            self.taxonomy,
            self.declared,
            self.variables,
            self.rules,
            self.waves,
            self.overrides,
        )

    @property
    def cross_respondent(self) -> DataFrame:
        sheet = read_cross_sheet(self.sources.table("mapping_sheets"))
        return dimensions.build_cross_respondent_dimension(sheet)

    def fetch_catalog(self) -> Catalog:
        """Collect the catalog in one small job and log a warning for each duplicate indicator ID."""
        columns = [
            *schemas.indicator_columns(self.waves),
            *map(catalog.options_column, self.waves),
            *("origin", "n_definitions", "items"),
        ]
        catalog_df = catalog.select_published_columns(
            derive_items(self.small.indicators, self.waves), columns
        )
        collected_catalog = Catalog(
            self.sources.spark,
            collect_as_arrow(catalog_df, "indicators"),
            self.waves,
            self.overrides,
        )
        for indicator_id in collected_catalog.repeated_ids:
            log.warning(
                "%s is defined more than once; its first definition counts",
                indicator_id,
            )
        return collected_catalog
