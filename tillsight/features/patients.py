"""Diabetes screening features. Each pipeline returns a fitted transformation that can be applied to new records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.features.cleaning import CapOutliers, FillMissing, zero_as_null
from tillsight.features.encoding import OneHot
from tillsight.features.matrix import Preprocessor, fit_preprocessor
from tillsight.features.projection import Projection, fit_steps
from tillsight.features.scaling import RobustScale, Standardize
from tillsight.functions.sql_text import bands
from tillsight.runtime import run_concurrently
from tillsight.sources.schemas import PATIENT_MEASURES

# Measurements for which the source encodes a missing reading as 0.
ZERO_AS_MISSING_COLUMNS = (
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
)

_CAP_QUANTILES = (0.05, 0.95)
_BMI_EDGES = (18.5, 24.9, 29.9, 100)

# Clinical bins for exploratory analysis, applied to cleaned measurements.
_AGE_GROUP = "CASE WHEN age >= 50 THEN 'senior' WHEN age >= 21 THEN 'mature' END"
STUDY_BANDS = {
    "age_cat": _AGE_GROUP,
    "bmi_cat": bands(
        "bmi", (0, *_BMI_EDGES), ("Underweight", "Healthy", "Overweight", "Obese")
    ),
    "glucose_cat": bands(
        "glucose", (0, 140, 200, 300), ("Normal", "Prediabetes", "Diabetes")
    ),
    "age_bmi": f"""CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'healthy'
        WHEN bmi < 30 THEN 'overweight' WHEN bmi >= 30 THEN 'obese' END || {_AGE_GROUP}""",
    "age_glucose": f"""CASE WHEN glucose < 70 THEN 'low' WHEN glucose < 100 THEN 'normal'
        WHEN glucose <= 125 THEN 'hidden' WHEN glucose > 125 THEN 'high' END || {_AGE_GROUP}""",
    "insulin_score": "IF(insulin BETWEEN 16 AND 166, 'Normal', 'Abnormal')",
}
_INTERACTION_FEATURES = {
    "glucose_insulin": "glucose * insulin",
    "glucose_pregnancies": "glucose * pregnancies",
}

# Clinical bins for the persisted diagnosis model, applied to raw measurements.
MODEL_BANDS = {
    "glucose_cat": bands("glucose", (-1, 139, 200), ("normal", "prediabetes")),
    "bmi_range": bands(
        "bmi", (-1, *_BMI_EDGES), ("underweight", "healthy", "overweight", "obese")
    ),
    "pressure_cat": bands(
        "blood_pressure", (-1, 79, 89, 123), ("normal", "hs1", "hs2")
    ),
    "age_cat": "CASE WHEN age < 35 THEN 'young' WHEN age <= 55 THEN 'middleage' WHEN age > 55 THEN 'old' END",
}


def filter_labelled_patients(patients: DataFrame) -> DataFrame:
    """Return the patients with a non-null outcome."""
    return patients.filter("outcome IS NOT NULL")


def fit_study_features(patients: DataFrame) -> Projection:
    """Fit median imputation of missing readings, outlier capping, binning, feature crosses and scaled interactions."""
    return fit_steps(
        patients,
        zero_as_null(ZERO_AS_MISSING_COLUMNS),
        FillMissing(ZERO_AS_MISSING_COLUMNS, "median"),
        CapOutliers(PATIENT_MEASURES, _CAP_QUANTILES),
        Projection(STUDY_BANDS | _INTERACTION_FEATURES),
        Standardize(list(_INTERACTION_FEATURES), "_z"),
    )


def fit_study_preprocessor(features_df: DataFrame) -> Preprocessor:
    """Fit standardisation and one-hot encoding on the study features."""
    return fit_preprocessor(
        features_df, [*PATIENT_MEASURES, *_INTERACTION_FEATURES], list(STUDY_BANDS)
    )


def fit_model_features(patients: DataFrame) -> Preprocessor:
    """Fit insulin capping, standardisation and one-hot encoding of the clinical bins on labelled patients."""
    binning = Projection(MODEL_BANDS)
    train_df = binning.transform(filter_labelled_patients(patients))
    scaling, encoding = run_concurrently(
        patients.sparkSession,
        lambda: fit_steps(
            train_df, CapOutliers(["insulin"]), Standardize(PATIENT_MEASURES, "_z")
        ),
        lambda: OneHot(list(MODEL_BANDS)).fit(train_df),
    )
    return Preprocessor(
        binning.then(scaling).then(encoding), scaling.outputs + encoding.outputs
    )


def fit_robust_scaled_features(patients: DataFrame) -> Preprocessor:
    """Fit insulin capping and robust (median and IQR) scaling of the measurements on labelled patients."""
    scaling = fit_steps(
        filter_labelled_patients(patients),
        CapOutliers(["insulin"], _CAP_QUANTILES),
        RobustScale(PATIENT_MEASURES),
    )
    return Preprocessor(scaling, scaling.outputs)
