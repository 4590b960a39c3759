"""Text expressions: markup removal and request normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One markup run: '<', then anything but '>' or a line break (\n, \r, U+0085,
# U+2028, U+2029), then '>'. This is the shortest '<'...'>' run on one line, the
# same runs a lazy '<.*?>' removes; '&amp;' entities and script bodies are kept.
MARKUP_PATTERN = r"<[^>\n\r\x{85}\x{2028}\x{2029}]*>"

# White space for request normalisation: ASCII space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE_RUN = r"[ \t\n\x{0B}\f\r]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_markup(col: Column | str) -> Column:
    """Delete every one-line ``<...>`` run, left to right; NULL stays NULL."""
    return F.regexp_replace(_c(col), MARKUP_PATTERN, "")


# The same white space characters, as a plain set for trimming.
WHITE_SPACE_CHARS = " \t\n\x0b\f\r"


def trim_white_space(col: Column | str) -> Column:
    """Trim white space (see ``WHITE_SPACE_RUN``) at both ends; no regex, linear in the text."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE_CHARS))


def normalise_request(col: Column | str) -> Column:
    """Markup removed, white space trimmed and collapsed to one space, lower-cased.

    Empty results become NULL so callers can skip them with one NULL test. No other
    Unicode folding: full-width letters and decomposed accents stay distinct.
    """
    # Collapsing runs first leaves at most one space at each end, which trim removes.
    collapsed = F.trim(F.regexp_replace(strip_markup(col), WHITE_SPACE_RUN, " "))
    return F.nullif(F.lower(collapsed), F.lit(""))


def strip_markup_sql(expr: str) -> str:
    """DuckDB SQL for ``strip_markup``, used by the reference queries that check the jobs."""
    return f"regexp_replace({expr}, '{MARKUP_PATTERN}', '', 'g')"


def trim_white_space_sql(expr: str) -> str:
    """DuckDB SQL for ``trim_white_space``."""
    return f"regexp_replace({expr}, '^[ \\t\\n\\x{{0B}}\\f\\r]+|[ \\t\\n\\x{{0B}}\\f\\r]+$', '', 'g')"


def normalise_request_sql(expr: str) -> str:
    """DuckDB SQL for ``normalise_request`` (NULL when blank)."""
    inner = f"lower(regexp_replace({trim_white_space_sql(strip_markup_sql(expr))}, '{WHITE_SPACE_RUN}', ' ', 'g'))"
    return f"nullif({inner}, '')"
