"""Sources: declared table schemas, delimited-text readers, line parsers and
building a table from caller-held records."""

from skein.sources.tables import SCHEMAS, read_table
from skein.sources.records import rows_to_table

__all__ = [
    "SCHEMAS",
    "read_table",
    "rows_to_table",
]
