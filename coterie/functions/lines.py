"""SQL expressions for parsing the ``id,id`` line format of edge, clustering and matching files."""

# Line patterns. An id is an optional sign and ASCII digits, and a line may end in one carriage return.
EDGE_LINE_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+,*\r?\z"
EDGE_PREFIX_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+(,|\r?\z)"
TWO_FIELDS_PATTERN = r"^[^,]*,[^,]+,*\z"


def first_id(line: str, allow_extra_columns: bool) -> str:
    """Parse the first id, or return null if the line is malformed or the id overflows 64 bits."""
    pattern = EDGE_PREFIX_PATTERN if allow_extra_columns else EDGE_LINE_PATTERN
    return f"IF({line} RLIKE r'{pattern}', try_cast(substring_index({line}, ',', 1) AS BIGINT), NULL)"


def second_id(line: str) -> str:
    """Parse the second id of a line validated by :func:`first_id`, or return null if it overflows 64 bits."""
    return (
        f"try_cast(substring_index(substring_index({line}, ',', 2), ',', -1) AS BIGINT)"
    )


def edge_line_error(line: str) -> str:
    """Classify the parse error of an edge line that is already known to be malformed."""
    stripped = rf"regexp_replace({line}, r'\r\z', '')"
    return f"""
        CASE WHEN {stripped} = '' THEN 'blank'
             WHEN {stripped} NOT RLIKE r'{TWO_FIELDS_PATTERN}' THEN 'field_count'
             WHEN {line} NOT RLIKE r'{EDGE_LINE_PATTERN}' THEN 'not_integer'
             ELSE 'out_of_range' END"""
