"""Text expressions."""

# Unicode whitespace plus the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"


def literal(value: str | bool | int | float) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def quote_identifier(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: str) -> str:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return rf"regexp_replace({text}, r'(?U)^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def name_key(name: str) -> str:
    """Build a join key from a name, normalising only case and leading or trailing spaces."""
    return f"lower(trim({name}))"


def join_strings(array_expr: str, separator: str) -> str:
    """Join an array into a string, treating null elements as empty. A null array returns null."""
    return f"array_join({array_expr}, {literal(separator)}, '')"
