"""Text normalization for comparing user-entered strings."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, octet_length, reflect, trim, when


def normalize_nfc(text: Column) -> Column:
    """Convert text to Unicode Normalization Form C (NFC).

    Spark has no built-in function for this, but bundles the ICU library for its collations.
    The ICU call is slow, so it is skipped for ASCII text, which is already normalized.
    """
    icu_method = lit("com.ibm.icu.text.Normalizer"), lit("compose")
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, reflect(*icu_method, text, lit(False))).otherwise(text)


def normalize_text(text: Column) -> Column:
    """Trim, lowercase and NFC-normalize the text."""
    return normalize_nfc(lower(trim(text)))
