"""Strict parsing of JSON text stored in a column."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(text: str, schema: str) -> str:
    """Parse exactly one complete JSON object, or return null. Mistyped fields become null."""
    return f"if({_is_json_object(text)}, from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def json_string(variant: str) -> str:
    """Extract a JSON string from a variant; return null for any other JSON type."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def is_json_false(variant: str) -> str:
    """Check whether a variant is JSON ``false``, rather than a string or number that casts to it."""
    return f"(schema_of_variant({variant}) <=> 'BOOLEAN' AND NOT try_cast({variant} AS boolean))"


def _is_json_object(text: str) -> str:
    """Check whether the text is a single JSON object with no trailing content.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array with
    its checksum as a sentinel. The sentinel is the second element only if nothing precedes it
    but the object.
    """
    wrapped = f"""concat('[', {text}, ',"', md5({text}), '"]')"""
    second_element = (
        f"get(from_json({wrapped}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1)"
    )
    return rf"({text} RLIKE r'\A[ \t\r\n]*\{{' AND {second_element} = md5({text}))"
