"""Table and stream sources and sinks."""

from tickforge.sources.files import read_table, with_row_position

__all__ = ["read_table", "with_row_position"]
