"""Parse write requests and other manually entered rows into the declared table schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from servicebay.functions.parsing import parse_date, parse_int, parse_time
from servicebay.sources.schema import WRITE_REQUESTS, Table

Parser = Callable[[Column], Column]

PROFILE_COLUMNS = ("name", "address", "email_address", "phone_number")

PARSERS = {
    "person.starting_date": parse_date,
    "person.compensation": parse_int,
    "visit.service_date": parse_date,
    "visit.starting_time": parse_time,
    "part_order.order_placement_date": parse_date,
    "part_order.expected_delivery_date": parse_date,
    "part_order.actual_delivery_date": parse_date,
    "part_order.quantity": parse_int,
    "notice.starting_date": parse_date,
}


def _get_field_paths(
    struct: str, *, only: tuple[str, ...] = (), without: str = ""
) -> dict[str, str]:
    names = only or WRITE_REQUESTS.schema[struct].dataType.fieldNames()
    return {name: f"{struct}.{name}" for name in names if name != without}


# Payload field paths for each request kind, keyed by column name. Deletes have no payload.
PAYLOADS = {
    "add_employee": _get_field_paths("person"),
    "update_employee": _get_field_paths("person", only=(*PROFILE_COLUMNS, "password")),
    "update_customer": _get_field_paths("person", only=(*PROFILE_COLUMNS, "password")),
    "book_visit": _get_field_paths("visit"),
    "place_order": _get_field_paths("part_order", without="actual_delivery_date"),
    "receive_order": _get_field_paths("part_order", only=("actual_delivery_date",)),
    "add_notice": _get_field_paths("notice"),
}


def parse_requests(requests_df: DataFrame, kind: str) -> DataFrame:
    """Parse and deduplicate requests of the given kind, renaming `row_id` to `id`.

    Values that fail to parse become null, and their raw text is recorded in `unreadable`.
    """
    column_specs = {
        name: (col(path), PARSERS.get(path)) for name, path in PAYLOADS[kind].items()
    }
    return (
        requests_df.where(col("kind") == kind)
        .select(
            "request_id",
            "statement_id",
            col("row_id").alias("id"),
            *_parse_columns(column_specs),
        )
        .distinct()
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast loosely typed rows to the table's schema, adding `unreadable` as in `parse_requests`.

    Missing columns are filled with null. Unknown columns raise a ValueError.
    """
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    source_types = dict(df.dtypes)

    def get_column_spec(name: str, target_type: str) -> tuple[Column, Parser | None]:
        if name not in source_types:
            return lit(None).cast(target_type), None
        if name == "starting_time":
            return col(name), parse_time
        if source_types[name] == "string" and target_type in ("date", "int"):
            return col(name), parse_date if target_type == "date" else parse_int
        return col(name), lambda value: value.try_cast(target_type)

    target_types = {field.name: field.dataType.simpleString() for field in table.schema}
    return df.select(
        _parse_columns(
            {name: get_column_spec(name, target_types[name]) for name in target_types}
        )
    )


def _parse_columns(
    column_specs: Mapping[str, tuple[Column, Parser | None]],
) -> list[Column]:
    parsed_columns, errors = [], []
    for name, (raw_column, parser) in column_specs.items():
        parsed_columns.append(
            (parser(raw_column) if parser else raw_column).alias(name)
        )
        if parser:
            error = concat(lit(f"{name}="), raw_column.cast("string"))
            errors.append(when(parsed_columns[-1].isNull(), error))
    return [*parsed_columns, concat_ws("; ", *errors).alias("unreadable")]
