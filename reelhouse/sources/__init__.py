"""Reading inputs and storing outputs: Parquet tables, CSV exports and the warehouse store."""
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse import open_warehouse, save_warehouse

__all__ = [ "read_table", "open_warehouse",
           "save_warehouse"]
