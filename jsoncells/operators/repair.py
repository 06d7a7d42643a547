"""Recover data from rejected records and corrupted cells."""

import pyarrow as pa
from pyspark.sql import DataFrame

from jsoncells.functions.batched import map_values
from jsoncells.functions.json_repair import mend
from jsoncells.functions.text import decode_byte_escapes, is_byte_escaped
from jsoncells.operators import records

_REPAIR_RESULT_TYPE = pa.struct([("mended", pa.string()), ("repairs", pa.string())])


def revalidate_ignoring_nulls(rejects: DataFrame, json_col: str = "value") -> DataFrame:
    """Revalidate rejected rows for flattening, ignoring their null fields.

    The original error code is kept in ``first_error``.
    """
    parsed = records.parse_records(
        rejects.withColumnRenamed("error", "first_error"), json_col
    )
    return records.mark_unflattenable(records.drop_null_fields(parsed))


def repair_and_revalidate(rejects: DataFrame) -> DataFrame:
    """Repair the malformed rows and run ``revalidate_ignoring_nulls``. ``repairs`` lists the fixes applied."""
    malformed = rejects.where("error = 'malformed'")
    attempts = malformed.withColumn(
        "attempt", map_values(mend, "value", _REPAIR_RESULT_TYPE)
    )
    return revalidate_ignoring_nulls(
        attempts.selectExpr(*rejects.columns, "attempt.*"), "mended"
    ).drop("mended")


def unescape_cells(cells: DataFrame) -> DataFrame:
    r"""Decode and return the cells stored as ``\xNN`` byte escapes, keeping the original in ``old_value``."""
    escaped = cells.where(is_byte_escaped("value"))
    decoded = escaped.selectExpr(
        "row_key",
        "family",
        "qualifier",
        "value AS old_value",
        f"{decode_byte_escapes('value')} AS value",
    )
    return decoded.where("value IS NOT NULL")
