"""Early churn prediction using logistic regression on features available at contract start."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    inline,
    lit,
    log,
    pmod,
    rint,
    when,
)

from coverbook.functions.columns import alias_columns, named_struct
from coverbook.functions.dates import epoch_hour, utc_date
from coverbook.learning.scores import compute_holdout_errors
from coverbook.learning.tariffs import Tariffs, verdict
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.sources.workspace import checkpoint_summary

EARLY_CHURN_DAYS = 180

_NIGHT_END_HOUR = 6
_DEFERRED_AFTER_DAYS = 7

# Pseudo-count of contracts used to smooth each product's churn rate towards the overall rate.
_PRIOR_CONTRACTS = 5
_REG_PARAM = 0.005


@dataclass(frozen=True)
class ChurnModel:
    tariffs: Tariffs
    product_risks: DataFrame
    base_rate: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, contracts: DataFrame) -> "ChurnModel":
        """Fit the model on staged contracts with a known outcome.

        All features have low cardinality, so contracts are aggregated once per combination and fitted as weighted rows.
        """
        tariffs = Tariffs.fit(contracts)
        features = _build_features()
        grouped = checkpoint_summary(
            tariffs.with_expected_premium(contracts)
            .groupBy("product_group", *alias_columns(features))
            .agg(
                F.count("*").alias("contracts"),
                count_if(is_early_churn()).alias("churned"),
            )
        )
        count, churned = (
            value or 0
            for value in grouped.agg(F.sum("contracts"), F.sum("churned")).first()
        )
        prior = (churned + 0.5) / (count + 1)
        prior_log_odds = math.log(prior / (1 - prior))
        rate = (F.sum("churned") + _PRIOR_CONTRACTS * prior) / (
            F.sum("contracts") + _PRIOR_CONTRACTS
        )
        risks = grouped.groupBy("product_group").agg(
            (log(rate / (1 - rate)) - prior_log_odds).alias("product_risk")
        )
        base_rate = churned / count if count else prior
        if churned in (0, count):
            return cls(tariffs, risks, base_rate, prior_log_odds, {})

        feature_names = ["product_risk", *features]
        weighted_labels = array(
            named_struct(label=lit(1), weight=col("churned")),
            named_struct(label=lit(0), weight=col("contracts") - col("churned")),
        )
        training_data = lookup_join(grouped, risks, ["product_group"]).select(
            array_to_vector(array(*feature_names)).alias("features"),
            inline(weighted_labels),
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, tol=1e-4
        )
        model = estimator.fit(
            checkpoint_summary(training_data.where(col("weight") > 0))
        )
        return cls(
            tariffs,
            risks,
            base_rate,
            model.intercept,
            dict(zip(feature_names, map(float, model.coefficients))),
        )

    def score(self, contracts: DataFrame) -> DataFrame:
        """Add `churn_probability`. Features default to 0 for unseen products (average risk) and missing timestamps."""
        features = {
            "product_risk": coalesce("product_risk", lit(0.0)),
            **_build_features(),
        }
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        risks = broadcast_if_small(self.product_risks)
        enriched = lookup_join(
            self.tariffs.with_expected_premium(contracts), risks, ["product_group"]
        )
        # Round off the floating-point noise caused by non-deterministic summation order across tasks.
        return enriched.select(
            *contracts.columns,
            F.round(1 / (1 + exp(-log_odds)), 6).alias("churn_probability")
        )

    def errors(self, scored: DataFrame) -> DataFrame:
        """Compute the mean squared error against `churned_early` for the model and for the training base rate."""
        label = col("churned_early").cast("double")
        model_error = (col("churn_probability") - label) ** 2
        baseline_error = (self.base_rate - label) ** 2
        return compute_holdout_errors(
            scored, "mean squared error", model_error, baseline_error
        )


def is_early_churn() -> Column:
    return coalesce(
        datediff(utc_date("churned_at"), utc_date("started_at")) < EARLY_CHURN_DAYS,
        lit(False),
    )


def early_churn_label(today: date) -> Column:
    """Return `is_early_churn` for contracts at least `EARLY_CHURN_DAYS` old, otherwise null."""
    return when(
        date_add(utc_date("started_at"), EARLY_CHURN_DAYS) <= today, is_early_churn()
    )


def _build_features() -> dict[str, Column]:
    lead_days = datediff(utc_date("started_at"), utc_date("acquisition_date"))
    markup = log(col("premium") / col("expected_premium"))
    features = {
        # An implausible premium is a data entry error and does not reflect what the customer pays.
        "markup": when(verdict() == "plausible", rint(markup * 10) / 10),
        "sold_at_night": pmod(epoch_hour("acquisition_date"), lit(24))
        < _NIGHT_END_HOUR,
        "deferred_start": lead_days > _DEFERRED_AFTER_DAYS,
        "backdated_start": lead_days < 0,
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in features.items()
    }
