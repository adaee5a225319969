"""Year-over-year comparison of claim cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.functions.amounts import total
from carelake.functions.dates import date_literal, in_years, utc_day
from carelake.functions.text import text_literal
from carelake.operators.grouping import aggregate
from carelake.operators.joins import union_all
from carelake.plans.gold import CALENDAR_END, CALENDAR_START

GRAINS = ("year", "quarter", "month")


def cost_yoy_pct(
    star_df: DataFrame,
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = (),
    first_year: int = CALENDAR_START.year,
    last_year: int = CALENDAR_END.year,
    where: str = "true",
) -> DataFrame:
    """Compute cost, prior-year cost and the relative change per group, grain and calendar period.

    The year range limits the reported periods without filtering out their prior-year data. Without `by`, every
    period is returned; with it, only those where the group has current or prior-year facts. The change is null
    if there is no prior cost, and -1 if there is only a prior cost. `where` filters the facts of both years.
    For a date range, or to include other measures, use `compute_measures` with `days`.
    """
    if not set(grains) <= set(GRAINS):
        raise ValueError(f"Grains must be among {GRAINS}, not {tuple(grains)}")
    last_year = min(last_year, CALENDAR_END.year)
    monthly_df = aggregate(
        star_df.filter(where).filter(
            in_years("start_ts", max(first_year - 1, CALENDAR_START.year), last_year)
        ),
        [*by, f"trunc({utc_day('start_ts')}, 'month') AS _month"],
        _cost=total("total_claim_cost"),
    )
    if not by:
        months_expr = f"sequence({date_literal(CALENDAR_START)}, {date_literal(CALENDAR_END)}, INTERVAL 1 MONTH)"
        monthly_df = union_all(
            monthly_df,
            star_df.sparkSession.sql(f"SELECT explode({months_expr}) AS _month"),
        )

    # Explode each month into its own period and, as the baseline, the period a year later. Grouping aligns the
    # two without a self-join, so null keys match and missing periods don't misalign the comparison.
    exploded_df = monthly_df.selectExpr(
        "*", f"explode(array({', '.join(map(text_literal, grains))})) AS grain"
    ).selectExpr("*", "explode(array(0, 12)) AS _shift")
    periods_df = aggregate(
        exploded_df,
        [*by, "grain", "add_months(trunc(_month, grain), _shift) AS period_start"],
        _now=total("IF(_shift = 0, _cost, NULL)"),
        _before=total("IF(_shift = 12, _cost, NULL)"),
    )
    return periods_df.filter(
        f"year(period_start) BETWEEN {first_year} AND {last_year}"
    ).selectExpr(
        *by,
        "grain",
        "period_start",
        "_now AS total_cost",
        "_before AS prior_cost",
        "try_divide(coalesce(_now, 0) - _before, _before) AS cost_yoy_pct",
    )
