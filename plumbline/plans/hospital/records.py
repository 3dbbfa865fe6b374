"""Hospital admissions: audit, cleaning, splitting and rebalancing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.categories import is_valid_label
from plumbline.operators.cleaning import (
    CleanedTable,
    CleaningRules,
    clean_table,
    coerce_numbers,
)
from plumbline.operators.features import get_numeric_columns
from plumbline.operators.profiling import (
    audit_table,
    describe,
    profile_missing_values,
    find_out_of_range_values,
)
from plumbline.operators.rebalancing import oversample_positives
from plumbline.operators.splits import SEED, stratified_split
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import HOSPITAL_RECORDS
from plumbline.sources.tables import read_table, read_with_extra_numeric_columns

LABEL = "readmitted_30d"
MEASURES = ("age", "bmi", "length_of_stay_days", "num_prev_admissions", "hba1c")
IDENTIFIERS = ("record_id", "patient_id")
CATEGORIES = ("department", "insurance_type", "gender")

RULES = CleaningRules(
    label=LABEL,
    numeric_text=["bmi"],
    # Physically plausible ranges, with inclusive bounds.
    ranges={"age": (0, 120), "bmi": (10, 60), "length_of_stay_days": (0, 60)},
    medians=MEASURES,
    modes=["department", "insurance_type"],
    initials={"gender": {"M": 0, "F": 1}},
)


def hospital_audit_report(spark: SparkSession, source: str) -> DataFrame:
    """Audit raw records for missing values, duplicates, range violations, category spellings and class balance."""
    return audit_table(
        read_parsed_records(spark, source), RULES.ranges, CATEGORIES, LABEL
    )


def hospital_numeric_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return summary statistics and the first out-of-range values for each raw numeric column."""
    records = read_parsed_records(spark, source)
    summary = describe(records, [*build_cleaning_rules(records).medians, LABEL])
    out_of_range = find_out_of_range_values(records, RULES.ranges, "record_id")
    return summary.join(out_of_range, "column_name", "left").selectExpr(
        *summary.columns, "coalesce(offenders, array()) AS offenders"
    )


def hospital_clean_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated records with no out-of-range values or nulls, ready for modelling.

    Side outputs: ``cleaning_log`` and ``missing_values``.
    """
    cleaned = clean_records(spark, source)
    Outputs(spark, output).write(
        cleaning_log=cleaned.log, missing_values=compare_missing_values(cleaned)
    )
    return cleaned.rows


def hospital_cleaning_log(spark: SparkSession, source: str) -> DataFrame:
    """Report what each cleaning step dropped or changed, and the values it imputed."""
    return clean_records(spark, source).log()


def hospital_stratified_split(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each labelled record to the train, validation or test split, with exact class proportions."""
    labelled = read_table(spark, source, HOSPITAL_RECORDS).filter(is_valid_label(LABEL))
    records = labelled.selectExpr("record_id", f"{LABEL} AS label").distinct()
    return split_records(records, seed).select(
        "record_id", "label", "class_rows", "split"
    )


def hospital_oversample_minority(spark: SparkSession, source: str) -> DataFrame:
    """Oversample readmissions in the cleaned records by an integer factor to roughly balance the classes."""
    clean_df = clean_records(spark, source).rows
    return oversample_positives(clean_df, LABEL).select(
        "record_id", "copy_no", *get_feature_names(clean_df), LABEL
    )


def clean_records(spark: SparkSession, source: str) -> CleanedTable:
    """Read and clean the records, returning them with their cleaning metadata."""
    records = read_with_extra_numeric_columns(spark, source, HOSPITAL_RECORDS)
    return clean_table(records, build_cleaning_rules(records))


def build_cleaning_rules(records: DataFrame) -> CleaningRules:
    """Build the cleaning rules, extending median imputation to any extra numeric columns."""
    return replace(
        RULES,
        medians=[
            *MEASURES,
            *get_numeric_columns(records, exclude=HOSPITAL_RECORDS.columns),
        ],
    )


def get_feature_names(
    clean_df: DataFrame, exclude: Sequence[str] = IDENTIFIERS
) -> list[str]:
    """Return the columns that are numeric after cleaning, except the label and those in ``exclude``."""
    return get_numeric_columns(clean_df, exclude=[LABEL, *exclude])


def split_records(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out 20% for testing and 10% of the remainder for validation, stratified by ``label``."""
    return stratified_split(
        records, "record_id", "label", test=0.2, validation=0.1, seed=seed
    )


def compare_missing_values(cleaned: CleanedTable) -> DataFrame:
    """Count missing values per column before and after cleaning."""
    before = profile_missing_values(coerce_numbers(cleaned.raw, RULES.numeric_text))
    after = profile_missing_values(cleaned.rows).selectExpr(
        "column_name", "n_missing AS missing_after"
    )
    return before.selectExpr("column_name", "n_missing AS missing_before").join(
        after, "column_name"
    )


def read_parsed_records(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw records, parsing ``bmi`` as a number and converting NaN to null."""
    return coerce_numbers(
        read_with_extra_numeric_columns(spark, source, HOSPITAL_RECORDS),
        RULES.numeric_text,
    )
