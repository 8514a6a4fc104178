"""Warehouse initialization and SQL view registration."""

from functools import partial

from fraudmart import schemas
from fraudmart.operators.history import OPEN_DAY
from fraudmart.paths import Location, SharedPath
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse import tables
from fraudmart.warehouse.errors import MissingMasterData
from fraudmart.warehouse.store import COMMITS_FOLDER, State, Update, Warehouse
from fraudmart.warehouse.tables import Table

MASTER_TABLES = (tables.CARDS, tables.ACCOUNTS, tables.CLIENTS)
LOADED_TABLES = (
    tables.TRANSACTIONS,
    tables.BLACKLIST,
    tables.TERMINAL_HISTORY,
    tables.REPORT,
)


def initialize_warehouse(warehouse: Warehouse, master_folder: Location | None) -> None:
    """Create any missing tables and register ``v_terminals``. Existing tables are left unchanged.

    Master data is loaded as is from ``<table name>.parquet`` in ``master_folder``, which is only
    required for the initial load.
    """
    update = warehouse.begin()
    if not all(update.has(table) for table in MASTER_TABLES + LOADED_TABLES):
        _create_tables(update, master_folder)
        update.commit()
    register_terminal_view(warehouse.latest())


def _create_tables(update: Update, master_folder: Location | None) -> None:
    spark = update.spark
    source_paths = {
        table: SharedPath(spark, master_folder) / f"{table.name}.parquet"
        for table in MASTER_TABLES
        if not update.has(table)
    }
    if source_paths and master_folder is None:
        raise MissingMasterData(
            f"{warehouse.root} has no master data yet; name a folder with it"
        )
    if missing := [str(path) for path in source_paths.values() if not path.exists()]:
        raise MissingMasterData(f"Master data not found: {', '.join(missing)}")

    def load_table(table: Table) -> None:
        update.replace(table, spark.read.parquet(source_paths[table].pattern))

    run_in_parallel(spark, *(partial(load_table, table) for table in source_paths))
    for table in LOADED_TABLES:
        update.create(table)


def read_master_data(state: State) -> MasterData:
    """Read the master data. Raises if it is missing, since no rule can fire without it."""
    if not all(state.has(table) for table in MASTER_TABLES):
        raise MissingMasterData(f"{state.root} has not been set up")
    return MasterData(*(state.read(table) for table in MASTER_TABLES))


def register_views(state: State) -> None:
    """Register the main tables as temp views pinned to ``state``, plus the live ``v_terminals``."""
    for table in MASTER_TABLES + LOADED_TABLES:
        state.read(table).createOrReplaceTempView(table.name)
    register_terminal_view(state)


def register_terminal_view(state: State, name: str = "v_terminals") -> None:
    """Register a view of the current terminals that reflects later loads from any process.

    Spark re-resolves a SQL view for each query, so the view always looks up the latest commit.
    """
    table = tables.TERMINAL_HISTORY
    table_path = state.root / table.name
    open_partition = f"{table.day_column}={OPEN_DAY}"
    # Write an empty file so the view's schema can be inferred while the history has no rows.
    state.scan(table, []).write.parquet(
        str(table_path / "write=blank" / open_partition), "ignore"
    )
    state.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT {", ".join(schemas.column_names(schemas.TERMINAL))}
        FROM parquet.{_quote_identifier(table_path.pattern)}
        WHERE {table.day_column} = DATE '{OPEN_DAY}' AND contains((
            SELECT max_by(get_json_object(value, '$.folders.{table.name}'), _metadata.file_name)
            FROM text.{_quote_identifier((state.root / COMMITS_FOLDER).pattern + "/*.json")}
            WHERE _metadata.file_name >= '{state.number:010}'
        ), 'write=' || write || '/{open_partition}')
    """)


def _quote_identifier(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"
