"""Churn features for telecom subscribers: cleaned charges, contract and service ratios, and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.features.cleaning import CapOutliers, recode
from tillsight.features.matrix import Preprocessor, fit_preprocessor
from tillsight.features.projection import Projection, fit_steps
from tillsight.features.scaling import MinMaxScale
from tillsight.functions.sql_text import with_sql_columns, literal
from tillsight.functions.text import parse_decimal_number
from tillsight.sources.schemas import SUBSCRIBER_ADD_ONS

CHURN_LABEL_SQL = "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
SCALED_COLUMNS = (
    "tenure",
    "monthly_charges",
    "total",
    "payment_ratio",
    "tenure_square",
    "service_share",
    "charge_per_service",
)

_SERVICE_COLUMNS = ("phone_service", *SUBSCRIBER_ADD_ONS)
_STRING_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "multiple_lines",
    "internet_service",
    *_SERVICE_COLUMNS,
    "paperless_billing",
    "payment_method",
)
_CATEGORICAL_COLUMNS = ("senior_citizen", *_STRING_COLUMNS)


def fit_churn_features(subscribers: DataFrame) -> Projection:
    """Fit a projection that adds `short_term`, the min-max scaled `SCALED_COLUMNS` and the 0/1 label `churned`."""
    base_exprs = {
        "total": f"coalesce({parse_decimal_number('total_charges')}, 0D)",
        "services": " + ".join(
            f"int({service} <=> 'Yes')" for service in _SERVICE_COLUMNS
        ),
        "short_term": "int(contract <=> 'Month-to-month')",
        "churned": CHURN_LABEL_SQL,
    }
    derived_exprs = {
        "payment_ratio": "try_divide(total + monthly_charges, (tenure + 1D) * monthly_charges)",
        "tenure_square": "pow(tenure, 2)",
        "service_share": f"services / {len(_SERVICE_COLUMNS)}",
        "charge_per_service": "monthly_charges / greatest(services, 1)",
    }
    return fit_steps(
        subscribers,
        recode(
            _STRING_COLUMNS, {"No internet service": "No", "No phone service": "No"}
        ),
        Projection(base_exprs, derived_exprs),
        CapOutliers(["payment_ratio"], (0.05, 0.95)),
        MinMaxScale(SCALED_COLUMNS),
    )


def with_indicator_list(features_df: DataFrame) -> DataFrame:
    """Add `indicators`, a sorted array of categorical `column=value` entries, omitting baseline (first) levels."""
    baselines = features_df.selectExpr(
        *(f"min({column})" for column in _CATEGORICAL_COLUMNS)
    ).first()
    entries = ", ".join(
        f"IF({column} != {literal(baseline)}, '{column}=' || {column}, NULL)"
        for column, baseline in zip(_CATEGORICAL_COLUMNS, baselines)
    )
    return with_sql_columns(
        features_df, indicators=f"sort_array(array_compact(array({entries})))"
    )


def fit_churn_preprocessor(features_df: DataFrame) -> Preprocessor:
    """Fit one-hot encoding on the categorical columns, passing through the already scaled numeric features."""
    return fit_preprocessor(
        features_df,
        ["short_term", *SCALED_COLUMNS],
        _CATEGORICAL_COLUMNS,
        standardize=False,
    )
