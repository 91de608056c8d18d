"""Jobs that initialize a warehouse and maintain its price table and security master."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import filter_without_pushdown
from afterbell.operators.bars import compact_bars, dedupe_bars
from afterbell.operators.corrections import (
    REPAIR_RULES,
    RepairRule,
    correct_bars,
    get_overridden_bars,
    repair_bars,
)
from afterbell.operators.indicators import INDICATOR_INPUTS
from afterbell.operators.securities import merge_master
from afterbell.operators.skew import bloom_prefilter
from afterbell.schemas import BAR_KEY, BAR_VALUES, BARS, STORED_BARS
from afterbell.session import cached, run_concurrently
from afterbell.sources.export import read_table
from afterbell.sources.scratch import materialize
from afterbell.sources.sizing import repartition_by_date
from afterbell.sources.tables import DatePartitionedTable
from afterbell.sources.warehouse import Warehouse

# Exported tables that can seed a warehouse, mapped to their warehouse table names.
IMPORTABLE_TABLES = {
    "price_bars": "bars",
    "securities": "securities",
    "bar_corrections": "corrections",
    "run_log": "run_log",
}


def import_tables(warehouse: Warehouse, data_dir: str, *names: str) -> None:
    """Overwrite warehouse tables with the named exported tables, keeping the first bar per key.

    If corrections are imported with the bars, they are applied first so bars are written only once.
    """
    tables = {name: read_table(warehouse.spark, data_dir, name) for name in names}
    corrections = tables.get("bar_corrections") if "price_bars" in tables else None

    def write_table(name: str, df: DataFrame) -> None:
        if name != "price_bars":
            getattr(warehouse, IMPORTABLE_TABLES[name]).replace(df)
        elif corrections is None:
            warehouse.bars.replace(dedupe_bars(repartition_by_date(df)), spread=True)
        else:
            # The join may shuffle the bars by key, so the writer must repartition them itself.
            warehouse.bars.replace(correct_bars(dedupe_bars(df), corrections))

    run_concurrently(
        warehouse.spark, *(partial(write_table, *table) for table in tables.items())
    )
    if corrections is not None:
        warehouse.seen_corrections.replace(corrections)


def apply_corrections(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Apply corrections to the bars for ``dates`` (default: all).

    Only bars whose values change are written, and only changes to high, low, close or volume mark
    indicator rows as stale.
    """
    warehouse.bars.finish_swap()
    bars = warehouse.bars.read() if dates is None else warehouse.bars.read_dates(dates)
    inputs = f"struct({', '.join(INDICATOR_INPUTS)})"
    corrections = warehouse.corrections.read()
    candidates = bloom_prefilter(bars, corrections, BAR_KEY).selectExpr(
        "*", f"{inputs} AS before"
    )
    overridden = get_overridden_bars(candidates, corrections)
    with cached(overridden.where("corrected")) as changed:
        warehouse.note_changes(changed.where(f"before IS DISTINCT FROM {inputs}"))
        warehouse.bars.upsert(changed)


def apply_pending_corrections(warehouse: Warehouse) -> None:
    """Apply new corrections incrementally, avoiding a daily full scan of the price table.

    Bars are corrected on load, so only dates with new corrections can need an update.
    """
    seen = warehouse.seen_corrections
    pending = warehouse.corrections.read().join(
        seen.read(), "correction_id", "left_anti"
    )
    if dates := collect_distinct_dates(pending):
        apply_corrections(warehouse, dates)
        seen.append(pending)


def apply_repair_rules(
    warehouse: Warehouse, rules: Sequence[RepairRule] = REPAIR_RULES
) -> DataFrame:
    """Apply repair rules to the price table and return the changed bars with their repairs.

    The changes are also recorded in the ``repairs`` table.
    """
    values = f"struct({', '.join(BAR_VALUES)})"
    repaired = repair_bars(
        warehouse.bars.read().selectExpr("*", f"{values} AS before"), rules
    )
    modified = filter_without_pushdown(repaired, f"before IS DISTINCT FROM {values}")
    changed = materialize(modified.drop("before"), "repaired-bars")
    warehouse.repairs.upsert(changed)
    warehouse.note_changes(changed)
    warehouse.bars.upsert(changed)
    return changed


def write_compacted(warehouse: Warehouse, stored: DataFrame) -> DatePartitionedTable:
    """Deduplicate stored bars and write them to ``compacted_bars``."""
    table = warehouse.dated_table("compacted_bars", {**STORED_BARS, "copies": "bigint"})
    table.replace(compact_bars(repartition_by_date(stored)), spread=True)
    return table


def write_corrected(
    warehouse: Warehouse, stored: DataFrame, corrections: DataFrame
) -> DatePartitionedTable:
    """Deduplicate stored bars, apply corrections and write the result to ``corrected_bars``."""
    table = warehouse.dated_table("corrected_bars", {**BARS, "corrected": "boolean"})
    table.replace(correct_bars(dedupe_bars(stored), corrections))
    return table


def write_repaired(
    warehouse: Warehouse, stored: DataFrame, rules: Sequence[RepairRule] = REPAIR_RULES
) -> DatePartitionedTable:
    """Deduplicate stored bars, apply repair rules and write the result to ``repaired_bars``."""
    table = warehouse.dated_table("repaired_bars", {**BARS, "repairs": "string"})
    table.replace(repair_bars(dedupe_bars(stored), rules))
    return table


def update_master(warehouse: Warehouse, listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Merge quote codes and names into the security master; return it with an ``action`` column."""
    merged = materialize(
        merge_master(warehouse.securities.read(), listed, otc), "merged-master"
    )
    warehouse.securities.replace(merged)
    return merged
