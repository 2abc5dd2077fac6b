"""Reading and writing tables: Parquet tables with a commit log, CSV at the edges."""

from lineledger.sources.store import TableStore, work_root
from lineledger.sources.files import export_csv, read_csv, read_source

__all__ = ["TableStore", "work_root", "export_csv", "read_csv", "read_source"]
