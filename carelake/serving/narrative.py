"""Generate a text summary of the KPI document: three trends, two risks and two actions.

A *narrator* is any object with a `model` label and a `write` method. It receives only the KPI document,
so an implementation that calls an external service can't leak patient records.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from typing import Protocol

from carelake.serving.kpi import RECENT_UTILIZATION_ROWS


class Narrator(Protocol):
    """Turns the KPI document into a management summary."""

    model: str

    def write(self, kpis: dict) -> str:
        """Return the summary text."""


@dataclass
class _Month:
    label: str
    is_whole: bool = True
    encounters_by_class: Counter = field(default_factory=Counter)
    cost_by_class: Counter = field(default_factory=Counter)

    def limited_to(self, classes: Collection[str | None]) -> "_Month":
        def select_classes(totals: Counter) -> Counter:
            return Counter({name: totals[name] for name in classes})

        return _Month(
            self.label,
            False,
            select_classes(self.encounters_by_class),
            select_classes(self.cost_by_class),
        )


def _get_latest_months(rows: list[dict]) -> tuple[_Month | None, _Month | None]:
    """Return the latest and previous months. If `rows` hits the row limit, its oldest month may be truncated."""
    months = {}
    for row in rows:
        month = months.setdefault(row["month"], _Month(row["month"]))
        month.encounters_by_class[row["encounter_class"]] += row["encounters"]
        month.cost_by_class[row["encounter_class"]] += row["total_cost"] or 0
    if len(rows) >= RECENT_UTILIZATION_ROWS:
        months[rows[-1]["month"]].is_whole = False
    latest, previous, *_ = [*months.values(), None, None]
    return latest, previous


def _filter_comparable_classes(latest: _Month, previous: _Month) -> _Month:
    """Return the latest month, restricted to the previous month's classes if that month may be truncated."""
    return (
        latest if previous.is_whole else latest.limited_to(previous.encounters_by_class)
    )


def _format_change(current: float, previous: float, label: str) -> str:
    if current == previous:
        return f", unchanged from {label}"
    pct_change = f" {abs(current - previous) / previous:.1%}" if previous > 0 else ""
    return f", {'up' if current > previous else 'down'}{pct_change} from {label}"


def _format_condition_name(row: dict) -> str:
    return " ".join((row["condition_desc"] or "").split()) or "an unnamed condition"


def _describe_monthly_trends(
    latest: _Month | None, previous: _Month | None
) -> list[str]:
    if latest is None:
        return ["No encounters are on record.", "No claims are on record."]
    encounters = latest.encounters_by_class.total()
    cost = latest.cost_by_class.total()
    if not latest.is_whole:
        prefix = f"The {len(latest.encounters_by_class)} classes listed for {latest.label}, which may not be all,"
        return [
            f"{prefix} had {encounters:,} encounters.",
            f"Claims in those classes alone total {cost:,.2f}.",
        ]
    volume_trend = cost_trend = ""
    if previous:
        comparable = _filter_comparable_classes(latest, previous)
        baseline_label = (
            previous.label
            if previous.is_whole
            else f"{previous.label} in the classes listed for that month"
        )
        volume_trend = _format_change(
            comparable.encounters_by_class.total(),
            previous.encounters_by_class.total(),
            baseline_label,
        )
        cost_trend = _format_change(
            comparable.cost_by_class.total(),
            previous.cost_by_class.total(),
            baseline_label,
        )
    return [
        f"{latest.label} had {encounters:,} encounters{volume_trend}.",
        f"Claims for {latest.label} total {cost:,.2f}{cost_trend}.",
    ]


def _describe_top_condition(conditions: list[dict]) -> str:
    if not conditions:
        return "No diagnosis has a claim on record."
    top = conditions[0]
    return (
        f"The costliest condition is {_format_condition_name(top)}: {top['total_cost']:,.2f} "
        f"over {top['encounters']:,} encounters of {top['patients']:,} patients."
    )


def _assess_cost_risk(
    latest: _Month | None, previous: _Month | None, conditions: list[dict]
) -> tuple[str, str]:
    """Return the top cost risk and its recommended action."""
    cost_increases = (
        _filter_comparable_classes(latest, previous).cost_by_class
        - previous.cost_by_class
        if previous
        else Counter()
    )
    if cost_increases:
        ((name, increase),) = cost_increases.most_common(1)
        name = name or "unclassified"
        prefix = (
            "Claims"
            if previous.is_whole
            else "Among the classes listed for both months, claims"
        )
        return (
            f"{prefix} rose most in {name} care: by {increase:,.2f} from {previous.label} to {latest.label}.",
            f"Review the {name} claims of {latest.label} for changes in volume, length of stay and price.",
        )
    if conditions:
        costliest = max(conditions, key=lambda row: row["avg_cost_per_encounter"])
        name = _format_condition_name(costliest)
        return (
            f"Encounters with {name} average {costliest['avg_cost_per_encounter']:,.2f} each.",
            f"Offer care management to patients with {name}.",
        )
    return (
        "Cost can't be assessed from the figures at hand.",
        "Check that claims and diagnoses are delivered.",
    )


@dataclass(frozen=True)
class RuleBasedNarrator:
    """Fills fixed templates with KPI values, so it needs no external service and can't fabricate figures."""

    model: str = "rule-based"
    readmission_alert: float = 0.15

    def write(self, kpis: dict) -> str:
        """Return the summary as three bulleted sections: trends, risks and actions."""
        latest, previous = _get_latest_months(kpis["monthly_utilization"])
        conditions = [
            row
            for row in kpis["top_conditions_by_cost"]
            if row["total_cost"] is not None
        ]
        risks, actions = zip(
            self._readmission_risk(kpis["overall_30d_readmission_rate"]),
            _assess_cost_risk(latest, previous, conditions),
        )
        sections = {
            "Trends": [
                *_describe_monthly_trends(latest, previous),
                _describe_top_condition(conditions),
            ],
            "Risks": risks,
            "Actions": actions,
        }
        return "\n".join(
            "\n- ".join([heading, *bullets]) for heading, bullets in sections.items()
        )

    def _readmission_risk(self, rate: float) -> tuple[str, str]:
        finding = f"{rate:.2%} of inpatient stays are followed by a readmission within 30 days"
        if rate >= self.readmission_alert:
            return (
                f"{finding}, which calls for attention.",
                "Book a follow-up visit at every discharge.",
            )
        return (
            f"{finding}.",
            "Keep tracking readmissions per provider, so that a rise is caught early.",
        )
