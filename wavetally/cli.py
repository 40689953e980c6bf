"""Build, refresh, export and validate the tables of a multi-wave school survey.

A STUDY is a folder in the standard layout, or a JSON manifest of sources. The exit status is 0 on
success, 1 if a check fails, and 2 if the input is invalid.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import FORM_WAVES, UPLOAD_WAVES, Wave, waves_of
from wavetally.errors import WavetallyError
from wavetally.operators.overrides import ScaleOverrides
from wavetally.operators.uploads import ROUTING_CONDITIONS, summarize_uploads
from wavetally.plans import (
    delivery,
    exports,
    handover,
    refresh,
    verification,
    warehouse,
)
from wavetally.plans.audit import audit_delivery
from wavetally.plans.denominators import audit_denominators
from wavetally.plans.figures import audit_formulas
from wavetally.plans.ingest import ingest_raw_csv
from wavetally.plans.microdata import publish_answers
from wavetally.plans.publication import check_indicator_count, check_publication_rules
from wavetally.queries.registry import REPORTS
from wavetally.session import isolated_session, session_builder
from wavetally.sources.csv_tables import write_csv
from wavetally.sources.inputs import RawFile, Sources
from wavetally.sources.releases import current_release
from wavetally.sources.uploads import read_uploaded_csv
from wavetally.streaming import jobs, runner
from wavetally.streaming.answers import read_current_answers
from wavetally.study import Study

log = logging.getLogger("wavetally")

SUCCESS, CHECK_FAILED, BAD_INPUT = 0, 1, 2
ROWS_SHOWN = 50

# A command returns whether its checks passed, or None if it runs no checks.
Command = Callable[[SparkSession, Namespace], bool | None]


def _parse_indicator_code(text: str) -> tuple[str, float]:
    indicator_id, code = text.rsplit("=", 1)
    return indicator_id, float(code)


def _study(spark: SparkSession, args: Namespace) -> Study:
    off_scale = {
        indicator_id: [
            code for other_id, code in args.off_scale if other_id == indicator_id
        ]
        for indicator_id, _ in args.off_scale
    }
    overrides = ScaleOverrides(off_scale, dict(args.positive_code))
    if args.study.endswith(".json"):
        return Study(Sources.from_manifest(spark, args.study), overrides=overrides)
    return Study.from_folder(spark, args.study, waves_of(args.form_years), overrides)


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_uploaded_csv(
            spark, args.uploads, line_breaks=not args.no_line_breaks
        )
    return Sources(spark, [], {"micro_uploads": args.uploads}).table("micro_uploads")


def _show(df: DataFrame) -> None:
    df.show(ROWS_SHOWN, truncate=60)


def _all_passed(check_results: DataFrame) -> bool:
    failures = check_results.where("NOT passed")
    if failures.isEmpty():
        log.info("All checks passed")
        return True
    _show(failures)
    return False


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV files into the five typed tables of a study folder, replacing any previous load."""
    files = [
        RawFile(respondent, int(year), path, "csv")
        for respondent, year, path in args.file
    ]
    ingest_raw_csv(spark, files, args.folder)


def build(spark: SparkSession, args: Namespace) -> None:
    """Publish the full delivery, replacing any previous one."""
    with _study(spark, args).last_job() as study:
        published = delivery.publish_delivery(study, args.delivery, strict=args.strict)
    for name in ("unmapped_questions", "school_conflicts", "table_list"):
        _show(published.read(name))


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Publish only the catalog, so the delivery can later be refreshed from uploads."""
    delivery.publish_catalog(_study(spark, args), args.delivery)


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile a delivery's facts against facts recomputed from its microdata."""
    result = verification.verify_delivery(current_release(spark, args.delivery))
    _show(result.facts)
    return result.passed(allow_repeats=not args.strict)


def verify_folder(spark: SparkSession, args: Namespace) -> bool:
    """Verify a plain folder of CSV tables from any producer, using the waves in its dim_wave."""
    result = verification.verify_plain_folder(spark, args.folder)
    _show(result.facts)
    return result.passed(allow_repeats=not args.strict)


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Recursively list the data tables in a folder, with their row counts and control totals."""
    _show(verification.folder_inventory(spark, args.folder).orderBy("path"))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery into typed warehouse tables for SQL queries, replacing any previous load."""
    warehouse.load_warehouse(current_release(spark, args.delivery), args.warehouse)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement and show the result. Warehouse tables can be referenced by name."""
    query_session = isolated_session(spark)
    warehouse.register_tables(current_release(query_session, args.warehouse))
    _show(query_session.sql(args.statement))


def coverage(spark: SparkSession, args: Namespace) -> None:
    """Compare a delivery's microdata row counts with the counts in its facts, per respondent type and wave."""
    _show(verification.coverage_by_wave(current_release(spark, args.delivery)))


def audit(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile published metrics against values recomputed from the raw files."""
    return _all_passed(
        audit_delivery(_study(spark, args), current_release(spark, args.delivery))
    )


def check_rules(spark: SparkSession, args: Namespace) -> bool:
    """Validate a delivery against the publication rules."""
    rules = _study(spark, args).definitions.rules
    return _all_passed(
        check_publication_rules(current_release(spark, args.delivery), rules)
    )


def check_formulas(spark: SparkSession, args: Namespace) -> bool:
    """Recompute every published metric with an independent implementation and show the mismatches."""
    result = audit_formulas(current_release(spark, args.delivery))
    log.info("Headlines with another direction: %d", result.n_wrong_directions)
    return (
        _all_passed(result.figures.withColumnRenamed("agrees", "passed"))
        and not result.n_wrong_directions
    )


def check_denominators(spark: SparkSession, args: Namespace) -> bool:
    """Check the school and student counts for each published rate against the raw forms and registry."""
    return _all_passed(
        audit_denominators(_study(spark, args), current_release(spark, args.delivery))
    )


def check_indicators(spark: SparkSession, args: Namespace) -> bool:
    """Check that a delivery contains each defined indicator exactly once and has the expected indicator count."""
    definitions = _study(spark, args).definitions
    return _all_passed(
        check_indicator_count(
            current_release(spark, args.delivery), definitions, args.expected
        )
    )


def relationships(spark: SparkSession, args: Namespace) -> None:
    """Show the orphan rows and duplicate parent keys for each foreign key relationship in a delivery."""
    _show(verification.check_star_schema(current_release(spark, args.delivery)))


def export_delivery(spark: SparkSession, args: Namespace) -> None:
    """Export a delivery's dimensions, facts and microdata with localized headers."""
    exported = handover.export_local_delivery(
        current_release(spark, args.delivery), args.output
    )
    _show(handover.local_header_report(exported))


def export_wide(spark: SparkSession, args: Namespace) -> None:
    """Export a delivery's microdata in wide format: one row per respondent and one column per indicator."""
    handover.export_analysis_files(current_release(spark, args.delivery), args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the raw files as coded and labelled CSV, along with a codebook."""
    study = _study(spark, args)
    files = exports.describe_raw_files(study)
    exports.export_raw_files(study, files, f"{args.output}/coded")
    exports.export_raw_files(study, files, f"{args.output}/labelled", labelled=True)
    exports.publish_codebook(study, files, f"{args.output}/codebook")


def export_local(spark: SparkSession, args: Namespace) -> None:
    """Export the microdata as CSV with localized headers."""
    _show(
        exports.header_report(
            exports.export_with_local_headers(_study(spark, args), args.output)
        )
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Split uploads into accepted and quarantined rows, and show the uploads with rejected rows."""
    indicators = _study(spark, args).catalog.indicators
    waves = waves_of(args.years)
    screened = refresh.screen_uploads(
        _read_uploads(spark, args), indicators, args.output, waves
    )
    _show(
        summarize_uploads(screened.read(*ROUTING_CONDITIONS)).where(
            "n_accepted < n_lines"
        )
    )


def refresh_facts(spark: SparkSession, args: Namespace) -> None:
    """Replace a delivery's microdata with the uploads, and rebuild its facts."""
    refresh.refresh_delivery(
        _read_uploads(spark, args), args.delivery, waves_of(args.years)
    )


def add_waves(spark: SparkSession, args: Namespace) -> None:
    """Append uploaded waves that are not yet in a delivery."""
    published = refresh.add_waves(
        _read_uploads(spark, args), args.delivery, waves_of(args.years)
    )
    _show(
        published.read("fact_headline").select(
            "abs_delta_rank", "topic_name", "respondent", "delta"
        )
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge uploaded corrections into a delivery's microdata, and rebuild its facts."""
    changes = refresh.apply_corrections(
        _read_uploads(spark, args), args.delivery, waves_of(args.years)
    )
    _show(changes.where("n_kept < n_rows"))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in an inbox folder."""
    writer = jobs.build_inbox_job(
        args.job, _study(spark, args), args.inbox, args.output, args.years
    )
    runner.start(writer, args.every).awaitTermination()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish the answers that the job current-answers holds in a folder as microdata CSV tables."""
    publish_answers(
        read_current_answers(current_release(spark, args.folder)), args.output
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a study folder and show the first rows, or write the full result as CSV."""
    report_df = REPORTS[args.name](spark, args.folder)
    if args.output:
        write_csv(report_df, args.output)
    else:
        _show(report_df)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the table paths in a folder's current release."""
    release = current_release(spark, args.folder)
    for name in release.tables:
        print(name, *release.folders(name), sep="\t")


def _add_years_option(
    parser: argparse.ArgumentParser, flag: str, waves: Sequence[Wave], help_text: str
) -> None:
    default = [wave.year for wave in waves]
    parser.add_argument(
        flag,
        nargs="+",
        type=int,
        default=default,
        metavar="YEAR",
        help=f"{help_text} (default: {default})",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wavetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in positional_args:
            subparser.add_argument(arg_name, metavar=arg_name.upper())
        if "study" in positional_args:
            _add_years_option(
                subparser, "--form-years", FORM_WAVES, "the waves in a study's folder"
            )
            for flag, help_text in (
                ("--off-scale", "is off the scale"),
                ("--positive-code", "is the positive answer"),
            ):
                subparser.add_argument(
                    flag,
                    action="append",
                    type=_parse_indicator_code,
                    default=[],
                    metavar="ID=CODE",
                    help=f"this code {help_text}",
                )
        if "uploads" in positional_args:
            subparser.add_argument(
                "--csv", action="store_true", help="the uploads are microdata CSV files"
            )
            subparser.add_argument(
                "--no-line-breaks",
                action="store_true",
                help="no CSV cell spans lines, so large files may be split",
            )
        return subparser

    add_command("build", build, "study", "delivery").add_argument(
        "--strict",
        action="store_true",
        help="stop on absent variables and on repeated or missing ids",
    )
    add_command("catalog", catalog, "study", "delivery")
    add_command("ingest", ingest, "folder").add_argument(
        "--file",
        action="append",
        nargs=3,
        required=True,
        metavar=("RESPONDENT", "YEAR", "CSV"),
        help="a raw file",
    )
    for subparser in (
        add_command("verify", verify, "delivery"),
        add_command("verify-folder", verify_folder, "folder"),
    ):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="also fail on repeated keys in the microdata",
        )
    add_command("inventory", inventory, "folder")
    add_command("load", load, "delivery", "warehouse")
    add_command("sql", sql, "warehouse", "statement")
    add_command("coverage", coverage, "delivery")
    add_command("audit", audit, "study", "delivery")
    add_command("check-rules", check_rules, "study", "delivery")
    add_command("check-formulas", check_formulas, "delivery")
    add_command("check-denominators", check_denominators, "study", "delivery")
    add_command("check-indicators", check_indicators, "study", "delivery").add_argument(
        "--expected",
        type=int,
        help="the number of indicators (default: as many as are defined)",
    )
    add_command("relationships", relationships, "delivery")
    add_command("export", export, "study", "output")
    add_command("export-local", export_local, "study", "output")
    add_command("export-delivery", export_delivery, "delivery", "output")
    add_command("export-wide", export_wide, "delivery", "output")
    _add_years_option(
        add_command("correct", correct, "uploads", "delivery"),
        "--years",
        (),
        "further waves to accept",
    )
    add_command("tables", tables, "folder")
    add_command("snapshot", snapshot, "folder", "output")
    stream_parser = add_command("stream", stream, "study", "inbox", "output")
    stream_parser.add_argument("--job", required=True, choices=jobs.JOB_NAMES)
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '10 minutes'"
    )
    for subparser in (
        add_command("screen", screen, "study", "uploads", "output"),
        add_command("refresh", refresh_facts, "uploads", "delivery"),
        add_command("add-waves", add_waves, "uploads", "delivery"),
        stream_parser,
    ):
        _add_years_option(
            subparser, "--years", UPLOAD_WAVES, "the waves that uploads may belong to"
        )
    report_parser = add_command("report", report)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of %(choices)s"
    )
    report_parser.add_argument("folder", metavar="FOLDER")
    report_parser.add_argument("--output", help="a new folder for the CSV files")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        passed = args.command(session_builder().getOrCreate(), args)
    except WavetallyError as error:
        log.error("%s", error)
        return BAD_INPUT
    return CHECK_FAILED if passed is False else SUCCESS
