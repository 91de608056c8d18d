"""Strict SQL parsers for raw feed values. Invalid input yields null instead of raising."""

_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_THOUSANDS_PATTERN = r"\A[+-]?\d{1,3}(?:,\d{3})++\z"

# The Republic of China calendar counts years from 1912.
_ROC_YEAR_OFFSET = 1911


def number(cell: str) -> str:
    """Parse a finite decimal number. Spark's cast alone would also accept ``12d`` and ``NaN``."""
    value = f"try_cast({cell} AS DOUBLE)"
    return f"IF(abs({value}) < double('inf') AND {cell} RLIKE r'{_NUMBER_PATTERN}', {value}, NULL)"


def roc_date(cell: str) -> str:
    """Parse a seven-digit ``yyyMMdd`` date in the Republic of China calendar."""
    year = f"try_cast(substr({cell}, 1, 3) AS INT) + {_ROC_YEAR_OFFSET}"
    iso_date = (
        f"concat_ws('-', string({year}), substr({cell}, 4, 2), substr({cell}, 6, 2))"
    )
    return rf"IF({cell} RLIKE r'\A\d{{7}}\z', try_cast({iso_date} AS DATE), NULL)"


def is_zero_text(cell: str) -> str:
    """Match ``0`` with optional trailing whitespace, the feed's sentinel for no trades."""
    return rf"({cell} RLIKE r'\A0\s*+\z')"


def strip_thousands_separators(cell: str) -> str:
    """Convert ``1,234,567`` to ``1234567``, leaving other text, such as ``12,34``, unchanged."""
    return f"IF({cell} RLIKE r'{_THOUSANDS_PATTERN}', replace({cell}, ',', ''), {cell})"
