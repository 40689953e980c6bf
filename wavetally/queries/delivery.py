"""Reports that build, document and validate deliveries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.analysis.school_types import school_type_breakdown
from wavetally.errors import ValidationError
from wavetally.operators.overrides import NO_OVERRIDES, ScaleOverrides
from wavetally.plans import (
    audit,
    denominators,
    documents,
    exports,
    figures,
    handover,
    publication,
    verification,
)
from wavetally.plans.warehouse import load_warehouse, register_tables
from wavetally.queries._support import scratch_delivery
from wavetally.session import isolated_session
from wavetally.sources.scratch import pin, scratch_folder
from wavetally.sources.small import in_session
from wavetally.study import Study

# One item has "no idea" as code 9, and in two others the label for "no" contains a positive keyword.
PROPOSED_OVERRIDES = ScaleOverrides(
    off_scale={"ST_AIM_01": [9]}, positive={"ST_CLUB_02": 1, "ST_CLUB_03": 1}
)


def delivery_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full delivery and list its tables, with row and column counts from the written files."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        return pin(
            delivery.read("table_list").select(
                "table_name", "kind", "n_rows", "n_columns"
            )
        )


def delivery_scale_overrides(
    spark: SparkSession, folder: str, overrides: ScaleOverrides = PROPOSED_OVERRIDES
) -> DataFrame:
    """Return the fact rows whose count or main value changes when ``overrides`` are applied."""

    def build_figures(scale_overrides: ScaleOverrides) -> DataFrame:
        with scratch_delivery(
            Study.from_folder(spark, folder, overrides=scale_overrides)
        ) as delivery:
            return pin(figures.main_figures(delivery))

    # Build sequentially so that only one delivery is on disk at a time.
    versions = [
        build_figures(scale_overrides) for scale_overrides in (NO_OVERRIDES, overrides)
    ]
    return (
        figures.changed_figures(*versions)
        .where("NOT (n <=> n_before AND value <=> value_before)")
        .drop("is_after")
    )


def delivery_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a delivery into warehouse tables and break down each visible indicator by school type."""
    with scratch_folder(spark) as warehouse_dir:
        # Free the delivery's disk space before querying the loaded tables.
        with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
            warehouse = load_warehouse(delivery, warehouse_dir)
        query_session = isolated_session(spark)
        register_tables(warehouse.in_session(query_session))
        breakdown = school_type_breakdown(
            *map(query_session.table, ("micro", "dim_indicator", "dim_school"))
        )
        return in_session(pin(breakdown), spark)


def column_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered column's type, nullability, localized header, description and sample value."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        doc_tables = documents.build_delivery_documents(
            delivery, documents.get_reusable_profiles(delivery, delivery)
        )
        return in_session(pin(doc_tables["column_dictionary"]), spark)


def table_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered table's size and purpose, and the join key and usage of each relationship."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        return pin(documents.table_definitions(delivery))


def handover_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the figures for a delivery's handover note, computed from its written tables."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        return pin(delivery.read("handover_summary"))


def relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each relationship in a written delivery for orphan rows and duplicate parent keys."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        return verification.check_star_schema(delivery)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published figures with values recomputed from the raw files."""
    study = Study.from_folder(spark, folder)
    with scratch_delivery(study) as delivery:
        return audit.audit_delivery(study, delivery)


def denominator_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each published rate's school and student counts with the raw forms and registry."""
    study = Study.from_folder(spark, folder)
    with scratch_delivery(study) as delivery:
        return denominators.audit_denominators(study, delivery)


def delivery_formula_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every numeric value in the five fact tables against a second implementation.

    Headline directions are not numeric and have no row in the result, so ``ValidationError`` is
    raised if a direction is wrong while all numeric values match.
    """
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery:
        result = figures.audit_formulas(delivery)
    if result.n_wrong_directions and result.figures.where("NOT agrees").isEmpty():
        raise ValidationError(
            f"{result.n_wrong_directions} headlines have the wrong direction"
        )
    return result.figures


def publication_rules_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check a delivery against the publication rules for hidden, single-year, banned and misfit items."""
    study = Study.from_folder(spark, folder)
    with scratch_delivery(study) as delivery:
        return publication.check_publication_rules(delivery, study.definitions.rules)


def indicator_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that a delivery's catalog, microdata and fact tables contain the expected indicators."""
    study = Study.from_folder(spark, folder)
    with scratch_delivery(study) as delivery:
        return publication.check_indicator_count(delivery, study.definitions)


def delivery_local_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered column's header and cell counts, read back from a localized export."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery, scratch_folder(
        spark
    ) as output_dir:
        return handover.local_header_report(
            handover.export_local_delivery(delivery, output_dir)
        )


def analysis_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each respondent's row, read back from the wide-format export for statistical software."""
    with scratch_delivery(Study.from_folder(spark, folder)) as delivery, scratch_folder(
        spark
    ) as output_dir:
        return pin(
            handover.analysis_file_report(
                handover.export_analysis_files(delivery, output_dir)
            )
        )


def raw_export_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw files as CSV and compute each variable's control totals from the export."""
    study = Study.from_folder(spark, folder)
    raw_files = exports.describe_raw_files(study)
    with scratch_folder(spark) as output_dir:
        return pin(
            exports.control_totals(
                exports.export_raw_files(study, raw_files, output_dir), raw_files
            )
        )


def raw_export_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Return label frequencies, read back from a CSV export with labels in place of codes."""
    study = Study.from_folder(spark, folder)
    raw_files = exports.describe_raw_files(study)
    with scratch_folder(spark) as output_dir:
        export = exports.export_raw_files(study, raw_files, output_dir, labelled=True)
        return pin(exports.label_frequencies(export, raw_files))


def codebook_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw variable: answer options, counts and summary statistics."""
    study = Study.from_folder(spark, folder)
    with scratch_folder(spark) as output_dir:
        raw_files = exports.describe_raw_files(study)
        return exports.publish_codebook(study, raw_files, output_dir).drop("col_no")


def header_alias_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each microdata column's header and cell counts, read back from a localized export."""
    with scratch_folder(spark) as output_dir:
        export = exports.export_with_local_headers(
            Study.from_folder(spark, folder), output_dir
        )
        return pin(exports.header_report(export))
