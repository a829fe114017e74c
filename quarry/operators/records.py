"""JSON records in a text column: typed fields, with records that do not fit set aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For each type of a field, the types of JSON values that it takes without loss.
ACCEPTED = {
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL.*|DOUBLE",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def typed_fields(df: DataFrame, column: str, fields: Mapping[str, str], fault: str = "fault") -> DataFrame:
    """Replace a column of JSON objects by its `fields`, a mapping of names to types of `ACCEPTED`.

    A row keeps whatever fields are sound. `fault` is null if all are, and otherwise says why not:
    `missing` (no record), `unreadable` (no JSON, or a key that repeats) or the names of the
    fields that are absent, null or of another type, joined by commas. Nothing is converted: the
    text "12" is no number. Other columns with the names of the new ones are replaced.
    """
    unknown = set(fields.values()) - set(ACCEPTED)
    if unknown:
        raise ValueError(f"unknown field types {sorted(unknown)}; use {sorted(ACCEPTED)}")
    others = [name for name in df.columns if name not in (column, fault, *fields)]
    # Parsed once, whatever the number of fields.
    read = F.struct(F.col(column).isNull().alias("missing"), F.try_parse_json(column).alias("record"))
    record = F.col(column)["record"]
    values = {}
    for name, kind in fields.items():
        path = f"$['{name}']"
        fits = F.schema_of_variant(F.try_variant_get(record, path, "variant")).rlike(f"^({ACCEPTED[kind]})$")
        values[name] = F.when(fits, F.try_variant_get(record, path, kind))
    unsound = F.concat_ws(",", *[F.when(value.isNull(), F.lit(name)) for name, value in values.items()])
    reason = F.when(F.col(column)["missing"], "missing").when(record.isNull(), "unreadable").otherwise(F.nullif(unsound, F.lit("")))
    parsed = df.select(*others, read.alias(column))
    return parsed.select(*others, *[value.alias(name) for name, value in values.items()], reason.alias(fault))
