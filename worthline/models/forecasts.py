"""Next-year company forecasts from MLlib models trained on annual statement history.

Features use only data up to each row's fiscal year. Missing values are imputed with zero and
flagged by an indicator feature, so every row gets a forecast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    last,
    lit,
    signum,
    when,
    zeroifnull,
)

from worthline.functions.conditions import clamp
from worthline.functions.finance import compound_growth_rate, ratio
from worthline.operators.metrics import fiscal_year_window, lag_years
from worthline.operators.valuation import Assumptions
from worthline.session import checkpoint_with_metrics

LAST_TRAINING_YEAR = 2021
MAX_GROWTH = 0.5

_COMPANY_KEY = ["ticker"]
_COMPANY_YEAR_KEY = ["ticker", "fiscal_year"]
_REG_PARAM = 1e-4
# Round coefficients to remove the floating-point noise from summing across partitions.
_COEFFICIENT_PLACES = 6


def forecast_growth(
    years: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict next year's revenue growth for the years after ``last_training_year``.

    The model is a linear regression on recent and long-run growth. ``actual_growth`` is populated
    where the next year's revenue is known.
    """

    def trailing_growth(span: int) -> Column:
        # Out-of-range growth is usually a data error and has no predictive value.
        growth = compound_growth_rate(
            revenue, lag_years(revenue, span, _COMPANY_KEY), span
        )
        return when(F.abs(growth) < MAX_GROWTH, growth)

    revenue = col("revenue")
    next_growth = ratio(lag_years(revenue, -1, _COMPANY_KEY), revenue) - 1
    history = years.filter(revenue > 0).withColumns(
        {
            "actual_growth": clamp(next_growth, -MAX_GROWTH, MAX_GROWTH),
            "last_growth": trailing_growth(1),
        }
    )
    features = {
        "last_growth": col("last_growth"),
        "growth_over_three": trailing_growth(3),
        "usual_growth": _shrunk_running_mean("last_growth"),
        "inexperience": _shrinkage_weight("last_growth"),
    }
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    scored = _fit_and_score(
        history, features, "actual_growth", estimator, last_training_year
    )
    predicted = coalesce(
        clamp(col("score"), -MAX_GROWTH, MAX_GROWTH), lit(Assumptions.default_growth)
    )
    return scored.select(
        *_COMPANY_YEAR_KEY, predicted.alias("predicted_growth"), "actual_growth"
    )


def forecast_losses(
    years: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict the probability of a net loss next year for the years after ``last_training_year``.

    The model is a logistic regression on current and long-run margins. The probability defaults to
    0.5 if there are no training rows.
    """

    def margin(amount: str) -> Column:
        return clamp(ratio(amount, "revenue"), -0.3, 0.3)

    history = years.withColumns(
        {
            "next_year_loss": lag_years("net_income", -1, _COMPANY_KEY) < 0,
            "margin": coalesce(margin("net_income"), margin("operating_income")),
            "result": signum(coalesce("net_income", "eps", "operating_cash_flow")),
        }
    )
    features = {
        "margin": last("margin", ignorenulls=True).over(
            fiscal_year_window(_COMPANY_KEY)
        ),
        "earlier_margin": lag_years("margin", 1, _COMPANY_KEY),
        "usual_margin": _shrunk_running_mean("margin"),
        "cash_margin": margin("operating_cash_flow"),
        "result": col("result"),
        "usual_result": _shrunk_running_mean("result"),
        "inexperience": _shrinkage_weight("result"),
    }
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=25, tol=1e-4
    )
    scored = _fit_and_score(
        history, features, "next_year_loss", estimator, last_training_year
    )
    probability = 1 / (1 + exp(-zeroifnull("score")))
    return scored.select(
        *_COMPANY_YEAR_KEY, probability.alias("loss_probability"), "next_year_loss"
    )


def _shrunk_running_mean(name: str) -> Column:
    """Return the company's running mean, shrunk toward zero when its history is short."""
    return F.sum(name).over(fiscal_year_window(_COMPANY_KEY)) * _shrinkage_weight(name)


def _shrinkage_weight(name: str) -> Column:
    return 1 / (count(name).over(fiscal_year_window(_COMPANY_KEY)) + 1)


def _fit_and_score(
    history: DataFrame,
    features: Mapping[str, Column],
    label: str,
    estimator: Estimator,
    last_training_year: int,
) -> DataFrame:
    """Fit on the training years and return later years with a linear ``score`` (null if no fit)."""
    inputs = array(
        *map(zeroifnull, features), *(isnull(n).cast("double") for n in features)
    )
    is_training_year = col("fiscal_year") <= last_training_year
    is_training_row = is_training_year & isnotnull(label)
    examples, metrics = checkpoint_with_metrics(
        history.withColumns(dict(features)).select(
            *_COMPANY_YEAR_KEY, label, inputs.alias("inputs")
        ),
        training_rows=count_if(is_training_row),
    )
    score = lit(None).cast("double")
    if metrics["training_rows"]:
        training = examples.filter(is_training_row).select(
            array_to_vector("inputs").alias("features"),
            col(label).cast("double").alias("label"),
        )
        model = estimator.fit(training)
        score = lit(round(model.intercept, _COEFFICIENT_PLACES))
        for index, weight in enumerate(model.coefficients):
            score += col("inputs")[index] * round(float(weight), _COEFFICIENT_PLACES)
    return examples.filter(~is_training_year).withColumn("score", score)
