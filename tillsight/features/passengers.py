"""Ship passenger features: name and family features, outlier capping, imputation, binning and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.features.cleaning import CapOutliers, FillMissing
from tillsight.features.encoding import MergeRareLevels
from tillsight.features.matrix import Preprocessor, fit_preprocessor
from tillsight.features.projection import fit_steps_in_parallel
from tillsight.features.scaling import Standardize
from tillsight.functions.sql_text import with_sql_columns
from tillsight.functions.text import (
    extract_first_group,
    count_space_separated_tokens,
    count_words_starting_with,
)
from tillsight.operators.missing import impute_by_group
from tillsight.runtime import checkpoint

_NUMERIC_COLUMNS = (
    "name_length",
    "name_words",
    "name_dr",
    "family_size",
    "sib_sp",
    "parch",
    "age",
    "fare",
    "age_class",
)
_CATEGORICAL_COLUMNS = (
    "pclass",
    "sex",
    "has_cabin",
    "is_alone",
    "title",
    "age_cat",
    "sex_cat",
    "embarked",
)


def engineer_passenger_features(passengers: DataFrame) -> DataFrame:
    """Derive features from the raw columns, imputing missing ages with the median age per title."""
    enriched = with_sql_columns(
        passengers,
        has_cabin="cabin IS NOT NULL",
        name_length="length(full_name)",
        name_words=count_space_separated_tokens("full_name"),
        name_dr=count_words_starting_with("full_name", "Dr"),
        title=extract_first_group("full_name", r" ([A-Za-z]+)\."),
        family_size="sib_sp + parch + 1",
        is_alone="sib_sp + parch = 0",
    ).drop("full_name", "ticket", "cabin")
    cleaning = fit_steps_in_parallel(
        enriched,
        CapOutliers(["age", "fare", "name_length"]),
        FillMissing(["embarked"], "mode"),
    )
    imputed = checkpoint(
        impute_by_group(cleaning.transform(enriched), "age", ["title"], "median")
    )
    binned = with_sql_columns(
        imputed,
        age_class="age * pclass",
        age_cat="CASE WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature' WHEN age >= 56 THEN 'senior' END",
        sex_cat="CASE WHEN age <= 21 THEN 'young' WHEN age < 50 THEN 'mature' WHEN age >= 50 THEN 'senior' END || sex",
    )
    return fit_steps_in_parallel(
        binned, MergeRareLevels(["title"]), Standardize(["age", "fare"], "_z")
    ).transform(binned)


def fit_passenger_preprocessor(features_df: DataFrame) -> Preprocessor:
    """Fit standardisation and one-hot encoding on the engineered passenger features."""
    return fit_preprocessor(features_df, _NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS)


def fit_raw_passenger_preprocessor(passengers: DataFrame) -> Preprocessor:
    """Fit a preprocessor on the raw columns, as a baseline for evaluating the engineered features."""
    return fit_preprocessor(
        passengers, ["pclass", "age", "sib_sp", "parch", "fare"], ["sex", "embarked"]
    )
