"""Service table maintenance: adopting existing tables, rewinding them and redriving rejects."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from epitally.operators import decode, offsets, repairs, targets
from epitally.operators.ledger import totals
from epitally.plans.consumers import REWIND_TO
from epitally.plans.workspace import Workspace
from epitally.schemas import ENVELOPE_COLUMNS, LEDGER_GROUP, LEDGER_TOTALS
from epitally.sinks.installation import TableCatalog
from epitally.sources.capture import Capture
from epitally.storage import checkpoint, write_and_read_back
from epitally.streaming import supply_upkeep
from epitally.streaming.report_service import start_report_service
from epitally.streaming.runtime import DRAIN
from epitally.streaming.supply_service import start_supply_service

# Column names of the six totals in an existing ledger table: the initials of their Chinese names.
LEDGER_INITIALS = dict(
    zip(LEDGER_TOTALS, ("cg", "xb", "jz", "xh", "xq", "kc"), strict=True)
)

# Each table's source columns for the label, id, detail and amount output columns.
_LISTED_COLUMNS = {
    "totals": ("datetime", None, None, "confirmedCount"),
    "provinces": ("datetime", "locationId", "provinceShortName", "confirmedCount"),
    "trend": ("dateId", None, None, "confirmedCount"),
    "imported": ("datetime", "pid", "provinceShortName", "confirmedCount"),
    "ledger": ("name", None, None, "stock"),
    "offsets": ("topic", "partition", "groupid", "offset"),
}


def serve_existing_tables(
    spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP, **table_names: str
) -> DataFrame:
    """Run both services against six existing tables with custom names and list their rows."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "takeover")
    catalog = TableCatalog(
        spark, workspace.folder, table_names, {"ledger": LEDGER_INITIALS}
    )
    tables = {role: catalog.table(role) for role in _LISTED_COLUMNS}
    seed_data = {
        "provinces": capture.stored_provinces(),
        "ledger": capture.stored_ledger(),
        "offsets": capture.stored_offsets(),
    }
    for role, table in tables.items():
        table.replace_all(seed_data.get(role, table.read()))
    before = {role: table.read() for role, table in tables.items()}

    dashboard = {target: tables[target.name] for target in targets.DASHBOARD}
    report_args = (
        capture.reports,
        dashboard,
        catalog.table("report_rejects"),
        workspace.path("reports"),
    )
    supply_tables = tables["ledger"], tables["offsets"], catalog.table("supply_rejects")
    with start_report_service(*report_args, DRAIN) as report_service:
        start_supply_service(
            capture.supplies, group, *supply_tables, workspace.restart_dir, DRAIN
        ).wait()
        report_service.wait()
    summaries = (
        _summarize_table_rows(role, before[role], table.read(), table.keys)
        for role, table in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def ledger_rewind_replay(
    spark: SparkSession,
    data_dir: str,
    group: str = LEDGER_GROUP,
    instant: datetime = REWIND_TO,
) -> DataFrame:
    """Rewind copies of the ledger and offsets, then resume; return the ledger after each phase."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "rewind")
    log = capture.supplies
    catalog = TableCatalog(spark, workspace.folder)
    ledger = catalog.table("ledger")
    offsets_table = catalog.table("offsets")
    ledger.replace_all(capture.stored_ledger())
    offsets_table.replace_all(capture.stored_offsets())

    def snapshot_ledger(phase: str, start: DataFrame, end: DataFrame) -> DataFrame:
        movements = decode.decode_named_movements(
            offsets.between(log.read(), start, end)
        )
        movement_counts = movements.groupBy("name").agg(count("*").alias("movements"))
        snapshot = (
            ledger.read().join(movement_counts, "name", "left").fillna({"movements": 0})
        )
        return checkpoint(snapshot.select(lit(phase).alias("phase"), "*"))

    stored_offsets = offsets.get_group_offsets(capture.stored_offsets(), group)
    supply_upkeep.rewind_ledger(
        log, group, instant, ledger, offsets_table, workspace.restart_dir
    )
    rewound_offsets = checkpoint(offsets.get_group_offsets(offsets_table.read(), group))
    rewound_ledger = snapshot_ledger("rewound", rewound_offsets, stored_offsets)

    tables = ledger, offsets_table, workspace.rejects()
    start_supply_service(log, group, *tables, workspace.restart_dir, DRAIN).wait()
    final_offsets = offsets.get_group_offsets(offsets_table.read(), group)
    return rewound_ledger.unionByName(
        snapshot_ledger("resumed", rewound_offsets, final_offsets)
    )


def movement_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess recoverable supply rejects, returning the outcome of every reject."""
    workspace = Workspace(spark, "redrive")
    catalog = TableCatalog(spark, workspace.folder)
    ledger, rejects, redriven = map(
        catalog.table, ("ledger", "supply_rejects", "redriven")
    )
    messages = Capture(spark, data_dir).supplies.read()
    validated = decode.validate_item_names(decode.validate_movements(messages))
    # Decode once for both tables and stage as splittable files. Only rejects need the raw bytes.
    reject_columns = {
        name: when(isnotnull("reason"), col(name)) for name in ENVELOPE_COLUMNS
    }
    staged = write_and_read_back(
        validated.withColumns(reject_columns), workspace.path("inspected")
    )
    ledger.upsert(totals(decode.filter_valid(staged)))
    rejects.upsert(decode.rejects(staged))

    supply_upkeep.redrive(rejects, ledger, redriven, workspace.restart_dir)
    revalidated = repairs.inspect_repaired(
        rejects.read().withColumnRenamed("reason", "old_reason")
    )
    redriven_with_stock = redriven.read().join(
        ledger.read().select("name", "stock"), "name"
    )
    return (
        revalidated.select(
            *rejects.keys, "old_reason", col("reason").alias("new_reason")
        )
        .join(redriven_with_stock, rejects.keys, "left")
        .drop("topic")
    )


def _summarize_table_rows(
    role: str, before: DataFrame, after: DataFrame, keys: list[str]
) -> DataFrame:
    label_col, id_col, detail_col, amount_col = _LISTED_COLUMNS[role]

    def cast_or_null(name: str | None, sql_type: str) -> Column:
        return (lit(None) if name is None else col(name)).cast(sql_type)

    old_amounts = before.select(
        *keys, cast_or_null(amount_col, "long").alias("old_amount")
    )
    return after.join(old_amounts, keys, "left").select(
        lit(role).alias("target"),
        cast_or_null(label_col, "string").alias("label"),
        cast_or_null(id_col, "long").alias("id"),
        cast_or_null(detail_col, "string").alias("detail"),
        cast_or_null(amount_col, "long").alias("amount"),
        "old_amount",
    )
