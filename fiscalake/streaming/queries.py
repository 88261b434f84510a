"""Entry points that run the streaming jobs on the extracts in a data folder.

Each job processes all available data and stops, unless `every` sets a trigger interval, and returns
the table that it maintains. Rerunning with the same `location` processes only new files; without a
`location`, the job starts with a fresh checkpoint in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.totals import totals_by
from fiscalake.paths import SharedPath
from fiscalake.scratch import create_scratch_dir
from fiscalake.staging.tables import DBASE_SPECS, source_schema
from fiscalake.streaming import mart, staging, totals


def _resolve_stream_location(
    spark: SparkSession, location: str | None, years: YearWindow
) -> str:
    """Return the stream's directory. Its year window is fixed, as processed files are not reread for other years."""
    if location is None:
        return create_scratch_dir(spark, "stream")
    window = f"{years.first} to {years.last}"
    if (
        stored_window := _get_or_init_setting(spark, location, "years", window)
    ) != window:
        raise ValueError(
            f"the stream at {location} covers {stored_window}; start {window} in a new location"
        )
    return location


def _get_or_init_setting(
    spark: SparkSession, location: str, name: str, first_value: str
) -> str:
    """Return a persisted stream setting, initializing it to `first_value` on the first run."""
    setting_path = SharedPath(spark, location) / name
    if not setting_path.exists():
        setting_path.create_text(first_value)
    return setting_path.read_text()


def stream_dbf_ingest(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage spending lines as their dBase files arrive, and return totals by delivery and year."""
    archive = DataFolder(spark, data_dir).delivery_stream()
    spec = DBASE_SPECS["expediente_meta"]
    stream_dir = _resolve_stream_location(spark, location, years)
    lines_table = staging.ingest_arriving_files(
        archive, spec, source_schema(spec), years, stream_dir, every
    )
    return totals_by(lines_table.finish(), "entrega", "ano_eje")


def stream_movement_line_match(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Join the stream of accrued movements to the stream of their lines.

    Each movement's lines are salted across `shards` tasks. The shard count is persisted per location.
    """
    stream_dir = _resolve_stream_location(spark, location, years)
    stored_shards = int(
        _get_or_init_setting(
            spark, stream_dir, "shards", str(shards or staging.DEFAULT_NUM_SHARDS)
        )
    )
    if shards not in (None, stored_shards):
        raise ValueError(
            f"the stream at {stream_dir} has {stored_shards} shards; start one with {shards} in a new location"
        )
    streams = map(
        DataFolder(spark, data_dir, years).stream,
        ["expediente_secuencia", "expediente_meta"],
    )
    return staging.join_movements_and_lines(
        *streams, stream_dir, every, stored_shards
    ).finish()


def stream_monthly_accruals(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly accrual totals per unit, deduplicating resent records."""
    movements_df = DataFolder(spark, data_dir, years).stream("expediente_secuencia")
    return totals.monthly_accruals(
        movements_df, _resolve_stream_location(spark, location, years), every
    ).finish()


def stream_certified_totals(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each certificate's total, with corrections superseding earlier movements."""
    movements_df = DataFolder(spark, data_dir, years).stream("certificado_secuencia")
    return totals.certified_totals(
        movements_df, _resolve_stream_location(spark, location, years), every
    ).finish()


def stream_overspending_alerts(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of certificates whose accruals exceed their certified amount."""
    data = DataFolder(spark, data_dir, years)
    phases_df = data.stream("expediente_fase")
    stream_dir = _resolve_stream_location(spark, location, years)
    return totals.overspending_alerts(
        phases_df, data["certificado_secuencia"], stream_dir, every
    ).finish()


def stream_spending_mart(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the spending mart incrementally as headers, phases, movements and lines arrive."""
    data = DataFolder(spark, data_dir, years)
    streams = map(
        data.stream,
        ["expediente", "expediente_fase", "expediente_secuencia", "expediente_meta"],
    )
    return mart.spending_mart(
        *streams,
        data["clasificador"],
        _resolve_stream_location(spark, location, years),
        every,
    ).finish()
