"""Diagnosis prevalence and comorbidity analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame

from carelake.operators.baskets import find_frequent_itemsets, count_item_pairs
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows

# Active years are encoded in a 64-bit bitmask.
MAX_PREVALENCE_YEARS = 62


def _to_basket_items(conditions: DataFrame) -> DataFrame:
    return conditions.selectExpr("patient_id AS basket", "snomed_code AS item")


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Return diagnosis pairs shared by at least two patients; `lift` > 1 means above-chance co-occurrence."""
    return count_item_pairs(_to_basket_items(conditions)).selectExpr(
        "item_a AS code_a",
        "item_b AS code_b",
        "baskets_both AS patients_both",
        "baskets_a AS patients_a",
        "baskets_b AS patients_b",
        "double(baskets_both) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_condition_sets(
    conditions: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_patients: int = 3,
) -> DataFrame:
    """Return sets of two or more diagnoses that meet `min_support` and `min_patients` among diagnosed patients."""
    itemsets = find_frequent_itemsets(
        _to_basket_items(conditions), min_support, min_patients
    )
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(items, ',') AS codes",
        "size(items) AS set_size",
        "baskets AS patients",
        "support",
    )


def condition_prevalence_yearly(
    conditions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count active and newly diagnosed patients per diagnosis and year.

    Conditions without a stop date are open-ended; those that stop before they start are ignored. Date ranges
    are merged into one year bitmask per patient and code before the shuffle, and exploded by year afterwards.
    """
    if not 0 <= last_year - first_year < MAX_PREVALENCE_YEARS:
        raise ValueError(f"Ask for 1 to {MAX_PREVALENCE_YEARS} years at a time.")
    valid_conditions = drop_null_rows(
        conditions, ["patient_id", "snomed_code", "start_date"]
    ).filter("stop_date IS NULL OR stop_date >= start_date")
    start_bit = f"greatest(year(start_date), {first_year}) - {first_year}"
    end_bit = f"least(year(stop_date), {last_year}) - {first_year}"
    per_patient = aggregate(
        valid_conditions,
        ["snomed_code", "patient_id"],
        years=f"bit_or(IF({start_bit} <= {end_bit}, shiftleft(2L, {end_bit}) - shiftleft(1L, {start_bit}), 0L))",
        onset="min(year(start_date))",
    )
    active_years = per_patient.selectExpr(
        "*", f"explode(sequence({first_year}, {last_year})) AS year"
    ).filter(f"getbit(years, year - {first_year}) = 1")
    return aggregate(
        active_years,
        ["snomed_code", "year"],
        active_patients="count(*)",
        new_patients="count_if(onset = year)",
    )
