"""Regex patterns for validating ids, contact details and passwords."""

import re

from pyspark.sql import Column

# Java regular expressions. \d and \w are ASCII only; a dot also matches line breaks.
SITE_ID = r"[SD]\d{4,}"
CENTER_PHONE = r"\d.\d{3}.\d{3}.\d{4}"
EMPLOYEE_ID = r"\d{9}"
CUSTOMER_ID = r"\d{4,}"
EMAIL = r"\w*@\w*.\w*"
PHONE = r"\d{3}-\d{3}-\d{4}|\d{10}"
STAFF_PASSWORD = r"[\w!@#%&|:.~-]{8,32}"
CUSTOMER_PASSWORD = r"[\w!@#$%&|:.~-]{8,32}"
LICENSE_PLATE = r"[A-Za-z0-9]{3}-[A-Za-z0-9]{4}"
LABOR_TYPE = r"low|high"
PART_ID = r"P\d{4,}"
VISIT_ID = r"H\d{4,}"
ORDER_ID = r"O\d{4,}"
NOTICE_ID = r"N\d{4,}"

STAFF_DOMAIN = "staff.example"


def staff_email_pattern(domain: str = STAFF_DOMAIN) -> str:
    """Build the regex for staff email addresses. Dots in `domain` match any character."""
    return r"\w*@" + ".".join(re.escape(label) for label in domain.split("."))


def contains(text: Column, pattern: str) -> Column:
    """Check whether the pattern occurs anywhere in the text. Null input returns null."""
    # Strip the optional prefix: it doesn't affect the result but makes the search quadratic.
    return text.rlike("(?s)" + pattern.removeprefix(r"\w*"))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Null input returns null."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")
