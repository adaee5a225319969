"""Predict the probability of readmission within 30 days of discharge using logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import start_of_day, time_literal, utc_day
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join
from carelake.operators.quality import drop_null_rows
from carelake.plans.gold import filter_by_class
from carelake.sources.scratch import materialize

# All features are known at discharge. Values are clipped so that an invalid date can't dominate the fit.
FEATURES = {
    "stay_length": "ln(1 + least(greatest(length_of_stay_days, 0), 30))",
    "implausible_stay": "double(length_of_stay_days < 0 OR length_of_stay_days > 180)",
    "age": "least(greatest(age, 0), 100) / 100",
    "age_unknown": "double(age IS NULL OR age < 0)",
    "male": "double(gender <=> 'M')",
    "earlier_stays": "ln(1 + least(earlier_stays, 50))",
    "recent_stays": "ln(1 + least(recent_stays, 20))",
    "reason": "ln(reason_rate / (1 - reason_rate))",
}
# Smoothing prior: at this many stays, a reason's own readmission rate and the overall rate have equal weight.
REASON_PRIOR_STAYS = 40
REGULARIZATION = 0.01
RISK_MARGIN = 1e-6


def _with_stay_history(stays: DataFrame) -> DataFrame:
    """Add the patient's number of admissions on earlier days, both all-time and in the preceding 365 days."""
    stays_with_day = stays.selectExpr("*", f"unix_date({utc_day('start_ts')}) AS day")
    daily_admissions = aggregate(
        stays_with_day, ["patient_id", "day"], admissions="count(*)"
    )
    prior_count_template = "sum(admissions) OVER (PARTITION BY patient_id ORDER BY day RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    patient_day = "day || ' ' || patient_id AS patient_day"
    history = daily_admissions.selectExpr(
        patient_day,
        f"coalesce({prior_count_template.format('UNBOUNDED')}, 0) AS earlier_stays",
        f"coalesce({prior_count_template.format(365)}, 0) AS recent_stays",
    )
    return lookup_join(
        stays_with_day.selectExpr("*", patient_day), history, "patient_day", "inner"
    )


def _prepare_discharges(
    encounters: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    stays = drop_null_rows(
        _with_stay_history(filter_by_class(encounters, "inpatient")), ["stop_ts"]
    )
    return lookup_join(
        stays, patients.selectExpr("patient_id", "birth_date", "gender"), "patient_id"
    ).selectExpr(
        "encounter_id",
        "readmitted_30d",
        f"stop_ts < {time_literal(start_of_day(cutoff))} AS is_past",
        "length_of_stay_days",
        "(day - unix_date(birth_date)) / 365.25D AS age",
        "gender",
        "earlier_stays",
        "recent_stays",
        "md5(lower(trim(coalesce(reason_desc, '')))) AS reason",
    )


def _with_reason_rate(discharges: DataFrame, base_rate: float) -> DataFrame:
    """Add `reason_rate`, the smoothed historical readmission rate per reason (leave-one-out target encoding)."""
    reason_stats = aggregate(
        discharges.filter("is_past"),
        ["reason"],
        seen="count(*)",
        returned="sum(readmitted_30d)",
    )
    numerator = f"coalesce(returned, 0) - IF(is_past, readmitted_30d, 0) + {REASON_PRIOR_STAYS * base_rate}D"
    denominator = f"coalesce(seen, 0) - int(is_past) + {REASON_PRIOR_STAYS}"
    return lookup_join(discharges, reason_stats, "reason").selectExpr(
        "*", f"({numerator}) / ({denominator}) AS reason_rate"
    )


def _fit_probability_expr(train_df: DataFrame) -> str:
    """Fit the regression and return it as a SQL expression, so that scoring is plain column arithmetic."""
    vector = array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
    regression = LogisticRegression(
        labelCol="readmitted_30d", regParam=REGULARIZATION, tol=1e-5
    )
    model = regression.fit(train_df.select(vector.alias("features"), "readmitted_30d"))
    terms = [
        f"{weight}D * ({feature})"
        for weight, feature in zip(model.coefficients, FEATURES.values())
    ]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def predict_readmission_risk(
    encounters: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the stays that ended before `cutoff` and predict `risk` for the remaining discharges.

    `patients` has one row per patient with `birth_date` and `gender`. If the training data doesn't contain
    both labels, no model is fitted and every discharge gets the smoothed base rate.
    """
    discharges = materialize(_prepare_discharges(encounters, patients, cutoff))
    num_stays, num_readmitted = (
        discharges.filter("is_past")
        .selectExpr("count(*)", "count_if(readmitted_30d = 1)")
        .first()
    )
    base_rate = (num_readmitted + 1) / (num_stays + 2)
    encoded = _with_reason_rate(discharges, base_rate)
    probability = (
        _fit_probability_expr(encoded.filter("is_past"))
        if 0 < num_readmitted < num_stays
        else f"{base_rate}D"
    )
    return encoded.filter("NOT is_past").selectExpr(
        "encounter_id",
        "readmitted_30d",
        f"least(greatest({probability}, {RISK_MARGIN}D), 1 - {RISK_MARGIN}D) AS risk",
    )
