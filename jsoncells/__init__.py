"""Import line-delimited JSON into keyed, sparse tables, then count, flatten and route it on Spark."""

from jsoncells.plans.counting import count_by_field
from jsoncells.plans.flattening import flatten_and_route, flatten_table
from jsoncells.plans.importing import import_files, import_lines
from jsoncells.plans.sharing import SharedRecords
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import CellTable

__all__ = [
    "CellTable",
    "SharedRecords",
    "Snapshots",
    "count_by_field",
    "flatten_and_route",
    "flatten_table",
    "import_files",
    "import_lines",
]
