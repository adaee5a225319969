"""Tests for column pruning in derived warehouse tables."""

from carelake.plans.warehouse import DerivedWarehouse
from carelake.sources.files import get_total_bytes
from tests.support import rows


def test_pruned_fact_matches_full_fact_and_uses_less_storage(spark, archive):
    warehouse = DerivedWarehouse(spark, archive)
    pruned_df = warehouse.facts("payer_id")
    full_df = warehouse.gold("fact_encounters")
    assert set(full_df.columns) - set(pruned_df.columns) == {
        "provider_id",
        "organization_id",
        "base_cost",
        "reason_desc",
    }
    assert rows(pruned_df) == rows(full_df, *pruned_df.columns)
    pruned_bytes, full_bytes = (
        sum(get_total_bytes(spark, file) for file in df.inputFiles())
        for df in (pruned_df, full_df)
    )
    assert pruned_bytes < full_bytes
