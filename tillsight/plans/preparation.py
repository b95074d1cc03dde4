"""Data cleaning and feature engineering jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.cleaning import FillMissing, MarkZerosAsMissing
from tillsight.features.encoding import (
    LabelEncoder,
    indicators,
    build_label_encoding,
    deduplicate_column_names,
)
from tillsight.features.houses import (
    DERIVED,
    fit_house_cleaning,
    fit_house_features,
    fit_house_matrix,
)
from tillsight.features.passengers import (
    engineer_passenger_features,
    fit_passenger_preprocessor,
)
from tillsight.features.patients import (
    MODEL_BANDS,
    ZERO_AS_MISSING_COLUMNS,
    STUDY_BANDS,
    filter_labelled_patients,
    fit_model_features,
    fit_study_features,
    fit_study_preprocessor,
)
from tillsight.features.projection import Projection, fit_steps_in_parallel
from tillsight.features.scaling import (
    MinMaxScale,
    QuantileBins,
    RobustScale,
    Standardize,
)
from tillsight.features.scouting import (
    LAYOUTS,
    parse_scout_lines,
    build_player_matrix,
    extract_typed_table,
)
from tillsight.features.subscribers import (
    SCALED_COLUMNS,
    fit_churn_features,
    fit_churn_preprocessor,
    with_indicator_list,
)
from tillsight.functions.sql_text import literal, aliased_columns, quoted
from tillsight.models.storage import save_model
from tillsight.operators.missing import impute_by_group
from tillsight.operators.outliers import drop_outliers, outlier_bounds
from tillsight.operators.profiling import first_distinct_values
from tillsight.operators.reshape import melt, text_columns
from tillsight.operators.sampling import with_exact_holdout, with_random_folds
from tillsight.plans.catalog import job
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.outputs import resolve_output_folder, write_outputs
from tillsight.sources.schemas import HOUSE_CATEGORIES, PATIENT_MEASURES
from tillsight.sources.tables import read_table


@job
def passenger_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build passenger features: name and family features, capped and imputed numeric values, and bins.

    Also writes the numeric feature matrix as `matrix`.
    """
    passengers = engineer_passenger_features(read_table(spark, data_dir, "passengers"))
    matrix = fit_passenger_preprocessor(passengers).matrix(
        passengers, ["passenger_id", "survived"]
    )
    write_outputs(spark, out_dir, tables={"matrix": matrix})
    return passengers.select(
        "passenger_id",
        "has_cabin",
        "name_length",
        "name_words",
        "name_dr",
        "title",
        "family_size",
        "is_alone",
        "age",
        "fare",
        "age_class",
        "age_cat",
        "sex_cat",
        "embarked",
        "age_z",
        "fare_z",
    )


@job
def clinical_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build screening features: impute placeholder zeros, cap outliers, add clinical bins and scaled interactions.

    Also writes the numeric feature matrix as `matrix` and placeholder zero counts per column as `hidden_gaps`.
    """
    raw_df = read_table(spark, data_dir, "patients")
    patients = fit_study_features(raw_df).transform(raw_df)
    missing_counts = (
        melt(raw_df, ZERO_AS_MISSING_COLUMNS, "double")
        .groupBy("column_name")
        .agg(*aliased_columns(missing_count="count_if(value = 0)"))
    )
    matrix = fit_study_preprocessor(patients).matrix(
        patients, ["patient_id", "outcome"]
    )
    write_outputs(
        spark, out_dir, csv={"hidden_gaps": missing_counts}, tables={"matrix": matrix}
    )
    interaction_columns = ["glucose_insulin_z", "glucose_pregnancies_z"]
    return patients.select(
        "patient_id",
        *ZERO_AS_MISSING_COLUMNS,
        "pedigree",
        *STUDY_BANDS,
        *interaction_columns,
    )


@job
def clinical_model_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the diagnosis model's features for each screening, fitting all statistics on labelled patients.

    Also writes the numeric feature matrix as `matrix` and saves the fitted preprocessor as `preparation`,
    which can be applied to new records without refitting.
    """
    raw_df = read_table(spark, data_dir, "patients")
    preprocessor = fit_model_features(raw_df)
    output_folder = write_outputs(
        spark,
        out_dir,
        tables={"matrix": preprocessor.matrix(raw_df, ["patient_id", "outcome"])},
    )
    save_model(spark, preprocessor, f"{output_folder}/preparation")
    scaled_columns = [f"{measure}_z" for measure in PATIENT_MEASURES]
    return preprocessor.projection.transform(raw_df).select(
        "patient_id", *MODEL_BANDS, *scaled_columns
    )


@job
def churn_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build churn features for each subscriber: cleaned charges, contract and service ratios, and indicators.

    Also writes the numeric feature matrix as `matrix`, with a 0/1 column per indicator.
    """
    raw_df = read_table(spark, data_dir, "subscribers")
    subscribers = fit_churn_features(raw_df).transform(raw_df)
    matrix = fit_churn_preprocessor(subscribers).matrix(
        subscribers, ["subscriber_id", "churned"]
    )
    write_outputs(spark, out_dir, tables={"matrix": matrix})
    return with_indicator_list(subscribers).select(
        "subscriber_id", "short_term", *SCALED_COLUMNS, "indicators", "churned"
    )


@job
def house_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean priced and unpriced houses together: cap outliers, impute missing values and merge rare categories."""
    houses = read_table(spark, data_dir, "houses")
    return fit_house_cleaning(houses).transform(houses)


@job
def house_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive twenty area, ratio, quality and age features from the cleaned house data.

    Also writes the numeric feature matrix as `matrix`.
    """
    raw_df = read_table(spark, data_dir, "houses")
    houses = fit_house_features(raw_df).transform(raw_df)
    write_outputs(
        spark,
        out_dir,
        tables={
            "matrix": fit_house_matrix(houses).matrix(
                houses, ["house_id", "sale_price"]
            )
        },
    )
    return houses.select("house_id", *DERIVED)


@job
def category_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_levels: int = 10,
) -> DataFrame:
    """Label-encode binary house columns and one-hot encode those with 3 to `max_levels` categories.

    Returns one row per house and feature. Also writes the `wide` table and saves the fitted label encoder
    as `codes`; its inverse restores the original categories.
    """
    houses = read_table(spark, data_dir, "houses")
    levels = first_distinct_values(houses, HOUSE_CATEGORIES, max_levels + 1)
    label_encoder = build_label_encoding(
        {column: values for column, values in levels.items() if len(values) == 2}
    )
    one_hot_levels = {
        column: values
        for column, values in levels.items()
        if 3 <= len(values) <= max_levels
    }
    indicator_exprs = indicators(one_hot_levels, flag_missing=True)
    one_hot_encoder = Projection(
        deduplicate_column_names(indicator_exprs, taken=houses.columns)
    )
    feature_names = [*label_encoder.outputs, *(name for name, _ in indicator_exprs)]
    columns = [*label_encoder.outputs, *one_hot_encoder.outputs]

    wide_df = (
        label_encoder.then(one_hot_encoder)
        .transform(houses)
        .select("house_id", *map(quoted, columns))
    )
    output_folder = write_outputs(spark, out_dir, tables={"wide": wide_df})
    save_model(spark, label_encoder, f"{output_folder}/codes")
    return melt(
        wide_df, columns, "int", keep=["house_id"], labels=feature_names
    ).withColumnRenamed("column_name", "feature")


@job
def feature_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    low: float = 0.0,
    high: float = 1.0,
) -> DataFrame:
    """Apply standard, robust and min-max scaling and quintile binning to passenger age and fare.

    Saves the fitted min-max scaler (range `low` to `high`) as `min_max`; its inverse restores the original values.
    """
    passengers = read_table(spark, data_dir, "passengers")
    columns = ["age", "fare"]
    min_max_scaler = MinMaxScale(columns, low, high, "_min_max").fit(passengers)
    save_model(
        spark, min_max_scaler, f"{resolve_output_folder(spark, out_dir)}/min_max"
    )
    other_steps = (
        Standardize(columns, "_standard"),
        RobustScale(columns, "_robust"),
        QuantileBins(columns, 5, "_quintile"),
    )
    scaled_df = min_max_scaler.then(
        fit_steps_in_parallel(passengers, *other_steps)
    ).transform(passengers)
    stack_args = ", ".join(
        f"{literal(c)}, {c}_standard, {c}_robust, {c}_min_max, {c}_quintile"
        for c in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, standard, robust, min_max, quintile)"
    return scaled_df.selectExpr("passenger_id", stack_expr)


@job
def subscriber_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical subscriber columns as 0, 1, ... in sorted category order."""
    subscribers = read_table(spark, data_dir, "subscribers")
    columns = text_columns(subscribers, exclude=["subscriber_id", "total_charges"])
    return (
        LabelEncoder(columns)
        .fit(subscribers)
        .transform(subscribers)
        .select("subscriber_id", *columns)
    )


@job
def clinical_hidden_gaps(
    spark: SparkSession, data_dir: str, *, may_be_zero: Sequence[str] = ("pregnancies",)
) -> DataFrame:
    """Replace placeholder zeros in the screenings with null; the source records missing measurements as 0."""
    patients = read_table(spark, data_dir, "patients")
    candidate_columns = [
        measure for measure in PATIENT_MEASURES if measure not in may_be_zero
    ]
    return MarkZerosAsMissing(candidate_columns).fit(patients).transform(patients)


@job
def passenger_simple_fills(
    spark: SparkSession, data_dir: str, *, statistic: str = "mean"
) -> DataFrame:
    """Impute passenger age and fare with the overall `mean` or `median`, and embarkation port with the mode."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "age", "fare", "embarked"
    )
    imputer = fit_steps_in_parallel(
        passengers,
        FillMissing(["age", "fare"], statistic),
        FillMissing(["embarked"], "mode"),
    )
    return imputer.transform(passengers)


@job
def passenger_group_fills(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("sex",),
    statistic: str = "mean",
) -> DataFrame:
    """Impute missing passenger ages with the group `mean` or `median`."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", *by, "age"
    )
    return impute_by_group(passengers, "age", by, statistic)


@job
def outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passengers whose age or fare is an outlier; missing values are not treated as outliers."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "age", "fare"
    )
    return drop_outliers(passengers, outlier_bounds(passengers, ["age", "fare"]))


@job
def holdout_and_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.2,
    folds: int = 5,
    seed: int = 17,
) -> DataFrame:
    """Deterministically assign labelled patients to a holdout split and, independently, to stratified folds."""
    patients = filter_labelled_patients(read_table(spark, data_dir, "patients")).select(
        "patient_id", "outcome"
    )
    key_columns = ["patient_id"]
    return with_random_folds(
        with_exact_holdout(patients, key_columns, test_share, seed),
        key_columns,
        folds,
        seed,
        "outcome",
    )


@job
def scouting_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every raw scouting line into a status and typed fields.

    Writes the `attributes` and `labels` tables, and a `quarantine` table of invalid lines with their raw text.
    """
    parsed_df = parse_scout_lines(read_table(spark, data_dir, "scout_lines"))
    quarantine_df = parsed_df.filter("status = 'bad'").select(
        "line_id", "file_kind", "line_text"
    )
    write_outputs(
        spark,
        out_dir,
        tables={
            "quarantine": quarantine_df,
            **{kind: extract_typed_table(parsed_df, kind) for kind in LAYOUTS},
        },
    )
    return parsed_df.drop("line_text")


@job
def scouting_player_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean scouting attribute scores into one row per outfield player, position and label."""
    return build_player_matrix(
        parse_scout_lines(read_table(spark, data_dir, "scout_lines"))
    )


@job
def movie_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    separator: str = ",",
) -> DataFrame:
    """Write the movie catalogue's free-text and vote columns to the `movies` CSV folder and read them back."""
    columns = ["movie_id", "title", "genres", "overview", "vote_average", "vote_count"]
    movies = read_table(spark, data_dir, "movies").select(*columns)
    path = f"{resolve_output_folder(spark, out_dir)}/movies"
    write_csv(movies, path, separator)
    return read_csv(spark, path, movies.schema, separator, multiline=True)
