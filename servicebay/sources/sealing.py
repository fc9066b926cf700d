"""Encrypt passwords in intermediate tables, which are stored in a folder that others can read.

A password is any string column or struct field whose name ends in "password". The key is generated
per process and never persisted, so files left by a crash can't be decrypted. Like any literal,
the key appears in query plans, so event logs need the same protection as the tables themselves.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aes_decrypt, aes_encrypt, col, lit
from pyspark.sql.types import StringType, StructField, StructType

_ENCRYPTION_KEY = secrets.token_bytes(32)

Conversion = Callable[[Column], Column]


def encrypt_passwords(df: DataFrame) -> DataFrame:
    """Encrypt all password fields. Equal values get different ciphertexts; nulls stay null."""
    return _convert_password_columns(
        df, df.schema, lambda plaintext: aes_encrypt(plaintext, lit(_ENCRYPTION_KEY))
    )


def decrypt_passwords(df: DataFrame, schema: StructType) -> DataFrame:
    """Decrypt the output of `encrypt_passwords`, given its `schema` before encryption."""
    return _convert_password_columns(
        df,
        schema,
        lambda ciphertext: aes_decrypt(ciphertext, lit(_ENCRYPTION_KEY)).cast("string"),
    )


def _convert_password_columns(
    df: DataFrame, schema: StructType, convert: Conversion
) -> DataFrame:
    columns = {
        field.name: _convert_password_value(
            col(_quote_field_name(field)), field, convert
        )
        for field in filter(_is_password_field, schema)
    }
    return df.withColumns(columns) if columns else df


def _convert_password_value(
    value: Column, field: StructField, convert: Conversion
) -> Column:
    if not isinstance(field.dataType, StructType):
        return convert(value)
    for subfield in filter(_is_password_field, field.dataType):
        value = value.withField(
            _quote_field_name(subfield),
            _convert_password_value(value[subfield.name], subfield, convert),
        )
    return value


def _is_password_field(field: StructField) -> bool:
    if isinstance(field.dataType, StructType):
        return any(map(_is_password_field, field.dataType))
    return isinstance(field.dataType, StringType) and field.name.endswith("password")


def _quote_field_name(field: StructField) -> str:
    return f"`{field.name.replace('`', '``')}`"
