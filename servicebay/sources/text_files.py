"""Lossless CSV and JSON Lines import and export that distinguishes empty strings from nulls."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StringType, StructType

from servicebay.sources.schema import Table
from servicebay.sources.scratch import materialize

FILE_FORMATS = ("csv", "json")
UNPARSED = "unparsed_record"

# RFC 4180 quoting. Null is an empty field and an empty string is "", so no sentinel is needed.
# A fixed line separator keeps the parser from normalizing line breaks inside a value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_table(df: DataFrame, folder: str, file_format: str) -> None:
    """Write `df` to a new folder. The `password` column is never exported."""
    options = CSV_DIALECT if file_format == "csv" else {}
    df.drop("password").write.format(file_format).options(**options).save(folder)


def import_table(
    spark: SparkSession,
    folder: str,
    file_format: str,
    table: Table,
    *,
    line_separator: str = "\n",
) -> tuple[DataFrame, DataFrame]:
    """Read a folder using the table's declared schema; missing columns are null.

    Returns the parsed rows and the raw text of any corrupt records.
    """
    reader = spark.read.format(file_format).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=UNPARSED
    )
    columns = table.columns
    if file_format == "csv":
        dialect = CSV_DIALECT | {"multiLine": True, "lineSep": line_separator}
        columns = spark.read.options(**dialect).csv(folder).columns
        if unknown_columns := set(columns) - set(table.columns):
            raise ValueError(f"{table.name} has no column {sorted(unknown_columns)}")
        # Spark also nulls quoted values that equal `nullValue`, so use one that no file contains.
        reader = reader.options(
            **dialect, enforceSchema=False, nullValue=uuid.uuid4().hex
        )
    schema = StructType([table.schema[name] for name in columns]).add(
        UNPARSED, StringType()
    )

    # Parse all columns once: column pruning would hide malformed values in the skipped columns.
    records_df = materialize(reader.schema(schema).load(folder))
    valid_df = records_df.where(isnull(UNPARSED)).to(table.schema)
    return valid_df, records_df.where(isnotnull(UNPARSED)).select(UNPARSED)
