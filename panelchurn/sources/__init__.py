"""Reading the input tables and writing the outputs."""

from panelchurn.sources.sinks import (
    read_table,
    write_csv,
    write_json_document,
    write_sorted,
    write_table,
)
from panelchurn.sources.storage import (
    checkpoint_root,
    ensure_checkpoint_dir,
    names_in,
    new_run_folder,
    newest_version,
    stable_folder,
    write_version,
)
from panelchurn.sources.tables import (
    INDEX_SCHEMA,
    INDEX_TABLE,
    MODEL_SCHEMA,
    MODEL_TABLE,
    PANEL_SCHEMA,
    PANEL_TABLE,
    read_csv_by_name,
    read_inputs,
    read_model_params,
    read_panel_csv,
    read_price_index_csv,
    read_panel,
    read_price_index,
    table_path,
)

__all__ = [
    "INDEX_SCHEMA",
    "INDEX_TABLE",
    "MODEL_SCHEMA",
    "MODEL_TABLE",
    "PANEL_SCHEMA",
    "PANEL_TABLE",
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "names_in",
    "new_run_folder",
    "newest_version",
    "read_csv_by_name",
    "read_inputs",
    "read_model_params",
    "read_panel_csv",
    "read_price_index_csv",
    "read_panel",
    "read_price_index",
    "read_table",
    "stable_folder",
    "table_path",
    "write_csv",
    "write_json_document",
    "write_sorted",
    "write_table",
    "write_version",
]
