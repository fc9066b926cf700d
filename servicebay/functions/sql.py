"""DuckDB SQL equivalents of the column functions, as `str.format` templates."""

SECONDS_OF_DAY = r"""CASE WHEN regexp_full_match({time}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN epoch(try_cast({time} AS TIME))::BIGINT END"""

END_TIME = f"""strftime(
    TIMESTAMP '2000-01-01' + to_seconds({SECONDS_OF_DAY} + round({{hours}} * 3600)), '%H:%M:%S')"""

PARSED_DATE = r"""(CASE
    WHEN contains({text}, '0000') THEN NULL
    WHEN regexp_full_match({text}, ' *\d\d\d\d-\d\d-\d\d *')
        THEN try_strptime(trim({text}), '%Y-%m-%d')
    WHEN regexp_full_match({text}, ' *\d\d?-([A-Za-z]{{3}}|[Ss][Ee][Pp][Tt])-\d\d\d\d *')
        THEN try_strptime(replace(lower(trim({text})), 'sept', 'sep'), '%d-%b-%Y')
    WHEN regexp_full_match({text}, ' *[A-Za-z]+ \d\d?, \d\d\d\d *')
        THEN try_strptime(trim({text}), '%B %d, %Y')
    END)::DATE"""

PARSED_TIME = r"""(CASE
    WHEN regexp_full_match({text}, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *') THEN trim({text})
    WHEN regexp_full_match({text}, ' *(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm] *')
        THEN strftime(try_strptime(upper(trim({text})), '%I:%M %p'), '%H:%M:%S')
    END)"""

PARSED_INT = r"""(CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *')
    THEN try_cast(trim({text}) AS INTEGER) END)"""
