"""Encoding rows as JSON messages and decoding messages back into typed rows.

A message is one flat JSON object per row, keyed by column name, with NULL written as JSON null.
Decoding is permissive: a message that is not a JSON object gives a row of NULLs. A text field takes
a number, boolean, object or array as its JSON text. A number field holding any other JSON type, a
quoted number included, is NULL while the other fields stay. Unknown keys are ignored, and key names
match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def encode_json(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as a JSON object keyed by column name."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.to_json(row, {"ignoreNullFields": "false"}).alias("value"))


def decode_json(
    messages: DataFrame,
    schema: StructType,
    *,
    value_column: str = "value",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Parse the message column with ``schema`` and flatten it into columns.

    ``value_column`` may be text or bytes (as a Kafka source delivers it). With ``corrupt_column``,
    the raw text of a message that does not parse is kept in that extra column.
    """
    options = {"mode": "PERMISSIVE"}
    parse_schema = schema
    if corrupt_column:
        options["columnNameOfCorruptRecord"] = corrupt_column
        parse_schema = StructType(list(schema.fields)).add(corrupt_column, "string")
    text = F.col(value_column).cast("string")
    parsed = messages.select(F.from_json(text, parse_schema, options).alias("m"))
    return parsed.select("m.*")
