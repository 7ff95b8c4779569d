"""Strict parsing of CSV text stored in a column.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Delivered files
each have their own header and must be rejected if malformed, so they are parsed with regexes.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def text_lines(content: str) -> str:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    without_bom = f"if(startswith({content}, '{_BYTE_ORDER_MARK}'), substr({content}, 2), {content})"
    return rf"array_remove(split(replace({without_bom}, '\r\n', '\n'), '\n'), '')"


def line_fields(line: str) -> str:
    """Split a line into unquoted fields, keeping empty strings; null if the quoting is malformed.

    A field must either contain no quotes or be fully quoted, with embedded quotes doubled.
    """
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})')"
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unescaped}, field))"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN {unquoted}
    END"""
