"""Reading and writing the job's tables: Parquet, CSV, date folders, cloud paths."""
from cellcast.sources.shipping import ship_package
from cellcast.sources.tables import read_table, read_weather, table_path
from cellcast.sources.workspace import scratch_path, stage_table, work_root

__all__ = [
    "read_table",
    "read_weather",
    "scratch_path",
    "ship_package",
    "stage_table",
    "table_path",
    "work_root",
]
