"""Response coverage and key integrity checks, based on ids rather than answers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavetally.config import ID_COLUMNS, PEOPLE, RAW_SOURCES, REGISTRY, SCHOOL
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import percent
from wavetally.functions.sql import is_in
from wavetally.operators.catalog import classify_links
from wavetally.operators.checks import repeated_keys
from wavetally.operators.items import Item
from wavetally.operators.joins import LookupTable
from wavetally.operators.micro import microdata
from wavetally.schemas import ANSWER_KEY, SCHOOL_KEY
from wavetally.sources.scratch import pin
from wavetally.sources.small import create_small_dataframe
from wavetally.study import Study

_FILE_KEY = ["respondent", "survey_year"]


def _select_respondent_ids(study: Study, respondent: str) -> DataFrame:
    df = study.sources.raw_table(respondent).where(is_in("survey_year", study.years))
    return df.selectExpr(
        f"'{respondent}' AS respondent",
        "survey_year",
        f"{ID_COLUMNS[respondent]} AS id_no",
        "schid AS school_id",
    )


def respondent_counts(study: Study) -> DataFrame:
    """Return exact respondent, school and microdata row counts per respondent type and wave."""
    forms = study.select_forms(
        study.items(), lambda questionnaire: [f"{len(questionnaire.items)} AS n_items"]
    )
    counts = forms.groupBy(*_FILE_KEY, "n_items").agg(
        *aliased_columns(
            n_respondents="count(DISTINCT id_no)",
            n_schools="count(DISTINCT school_id)",
            n_forms="count(*)",
        )
    )
    # School forms are merged into one per school, whereas each individual's form produces its own rows.
    n_rows_expr = f"if(respondent = '{SCHOOL}', n_schools, n_forms) * n_items"
    return counts.selectExpr(
        *_FILE_KEY, "n_respondents", "n_schools", f"{n_rows_expr} AS n_rows"
    )


def school_response_rates(study: Study) -> DataFrame:
    """Return enrollment, respondent counts and response rates per registered school and wave."""
    respondents = (
        stack(_select_respondent_ids(study, respondent) for respondent in PEOPLE)
        .dropna()
        .distinct()
    )
    count_exprs = {
        f"n_{respondent}s": f"count_if(respondent = '{respondent}')"
        for respondent in PEOPLE
    }
    response_counts = respondents.groupBy(*SCHOOL_KEY).agg(
        *aliased_columns(**count_exprs)
    )
    schools = study.schools.join(response_counts, list(SCHOOL_KEY), "left").fillna(
        0, list(count_exprs)
    )
    return schools.selectExpr(
        "survey_year",
        "school_id",
        "enrollment",
        *count_exprs,
        f"{percent('n_students', 'enrollment')} AS student_pct",
        f"{percent('n_parents', 'n_students')} AS parent_pct",
    )


def _mapped_variables(study: Study) -> DataFrame:
    def count_variables(items: list[Item], respondent: str, year: int) -> int:
        file_items = (
            item
            for item in items
            if (item.respondent, item.survey_year) == (respondent, year)
        )
        return len({item.source_var for item in file_items})

    absent_items = study.absent_items(RAW_SOURCES)
    rows = [
        {
            "respondent": respondent,
            "survey_year": year,
            "n_mapped": count_variables(study.catalog.items, respondent, year),
            "n_mapped_absent": count_variables(absent_items, respondent, year),
        }
        for respondent in RAW_SOURCES
        for year in study.years
    ]
    schema = (
        "respondent string, survey_year int, n_mapped bigint, n_mapped_absent bigint"
    )
    return create_small_dataframe(study.spark, rows, schema)


def preflight(study: Study) -> DataFrame:
    """Return one row of pre-build data quality metrics per raw file. Raises if a file is missing."""
    study.prepare(RAW_SOURCES)
    ids = stack(_select_respondent_ids(study, respondent) for respondent in RAW_SOURCES)
    by_id = (
        ids.groupBy(*_FILE_KEY, "id_no")
        .count()
        .selectExpr(
            *_FILE_KEY,
            "count AS n_rows",
            "if(id_no IS NULL, count, 0) AS n_null_ids",
            "if(id_no IS NOT NULL AND count > 1, 1, 0) AS n_repeated_ids",
        )
    )
    registered_schools = (
        _select_respondent_ids(study, REGISTRY).select(*SCHOOL_KEY).distinct()
    )
    by_school = ids.groupBy(*_FILE_KEY, "school_id").agg(
        *aliased_columns(n_unregistered="count(*)")
    )
    codebook = study.sources.table("codebook").where(
        f"{is_in('respondent', RAW_SOURCES)} AND {is_in('survey_year', study.years)}"
    )
    partial_metrics = [
        _mapped_variables(study),
        by_id,
        by_school.join(registered_schools, list(SCHOOL_KEY), "left_anti"),
        codebook.selectExpr(*_FILE_KEY, "1 AS n_variables"),
    ]
    metric_cols = (
        *("n_rows", "n_variables", "n_mapped", "n_mapped_absent"),
        *("n_null_ids", "n_repeated_ids", "n_unregistered"),
    )
    agg_exprs = aliased_columns(
        **{column: f"coalesce(sum({column}), 0)" for column in metric_cols}
    )
    return stack(partial_metrics).groupBy(*_FILE_KEY).agg(*agg_exprs)


def find_duplicate_answers(study: Study) -> DataFrame:
    """Return duplicate microdata keys with the number of distinct values for each.

    A duplicate key implies a duplicate id, so only forms with duplicate ids are unpivoted.
    """
    items = study.items(PEOPLE)
    join_keys = ["first_slot", "id_or_blank"]

    def add_join_key(forms: DataFrame) -> DataFrame:
        return with_columns(forms, id_or_blank="coalesce(respondent_id, '')")

    duplicate_ids = pin(
        repeated_keys(add_join_key(study.select_forms(items)), join_keys).select(
            *join_keys
        )
    )
    forms = LookupTable(duplicate_ids, join_keys).join(
        add_join_key(study.forms(items)), "left_semi"
    )
    return repeated_keys(
        microdata(forms, items), ANSWER_KEY, n_values="count(DISTINCT value)"
    )


def find_duplicate_keys(study: Study) -> DataFrame:
    """Return all duplicate keys in the microdata, the registry and the indicator definitions."""
    definitions = study.definitions
    classified_links = classify_links(
        definitions.links, definitions.taxonomy, study.waves
    )
    indicator_ids = stack(
        df.select("indicator_id") for df in (classified_links, definitions.declared)
    )
    duplicate_schools = repeated_keys(
        study.sources.raw_table(REGISTRY), ["survey_year", "schid"]
    )
    duplicates = {
        "micro": find_duplicate_answers(study),
        "registry": with_columns(duplicate_schools, respondent_id="string(schid)"),
        "catalog": repeated_keys(indicator_ids, ["indicator_id"]),
    }
    return stack(
        with_columns(df, dataset=f"'{name}'") for name, df in duplicates.items()
    ).select(
        "dataset", "indicator_id", "survey_year", "respondent_id", "n_rows", "n_values"
    )
