"""SQL expression builders for cleaning text and formatting labels."""

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0D + 1),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200A + 1),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def cleaned(text: str) -> str:
    """Trim leading and trailing spaces (U+0020 only) and convert empty strings to null."""
    return f"nullif(trim({text}), '')"


def strip_white_space(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; the result may be an empty string."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def stripped(text: str) -> str:
    """Trim leading and trailing Unicode whitespace and convert empty strings to null."""
    return f"nullif({strip_white_space(text)}, '')"


def short_label(text: str, longest: int = 18, head: int = 8, tail: int = 5) -> str:
    """Build a chart label, replacing the middle with an ellipsis if longer than ``longest``."""
    truncated = f"concat(left({text}, {head}), '\N{HORIZONTAL ELLIPSIS}', right({text}, {tail}))"
    return f"if(length({text}) > {longest}, {truncated}, {text})"
