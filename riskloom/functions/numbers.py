"""Arithmetic that never raises, and strict numeric parsing. All functions take and return SQL expressions."""

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_SHORT_DECIMAL_PATTERN = r"^-?\d{1,18}+\.?\d{0,18}+\z"
_SHORT_INTEGER_PATTERN = r"^-?\d{1,18}\z"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"


def safe_abs(expr: str) -> str:
    """Return the absolute value, or null for the minimum bigint, where ``abs`` would raise on overflow."""
    return f"IF({expr} > 0, {expr}, try_subtract(0, {expr}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if the result is undefined or not finite."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals, since a bigint product overflows at about three billion rows."""
    return f"(CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0)))"


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build a sort key precise enough to distinguish all ratios of counts up to a trillion."""
    return f"try_divide(CAST({numerator} AS DECIMAL(13, 0)), CAST({denominator} AS DECIMAL(24, 0)))"


def spells_decimal(expr: str) -> str:
    """Check whether a string is a decimal number, allowing a sign, point, exponent and surrounding spaces.

    A plain cast would also accept ``inf``, ``NaN``, ``1d`` and hexadecimal numbers.
    """
    return f"({expr} RLIKE r'{_DECIMAL_PATTERN}')"


def is_integral_string(expr: str) -> str:
    """Check whether a string is an integer-valued decimal. Inspects the digits, so any magnitude works."""
    digits = rf"regexp_replace({expr}, r'[eE].*|\D', '')"
    n_significant_digits = f"length(trim(TRAILING '0' FROM {digits}))"
    n_integer_digits = rf"length(regexp_extract({expr}, r'^[ +-]*(\d*)', 1))"
    exponent = rf"coalesce(try_cast(nullif(regexp_extract({expr}, r'[eE](\S+)', 1), '') AS DOUBLE), 0D)"
    return f"({spells_decimal(expr)} AND ({n_significant_digits} = 0 OR {n_significant_digits} <= {n_integer_digits} + {exponent}))"


def to_double(expr: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"""CASE
        WHEN {expr} RLIKE r'{_SHORT_DECIMAL_PATTERN}' THEN {parsed}
        WHEN {spells_decimal(expr)} THEN {finite_or_null(parsed)}
    END"""


def to_bigint(expr: str) -> str:
    """Parse an integer-valued string (``12``, ``12.0``, ``1.2e1``) as a bigint; null if invalid or out of range."""
    magnitude = f"abs(try_cast({expr} AS DOUBLE))"
    return f"""CASE
        WHEN {expr} RLIKE r'{_SHORT_INTEGER_PATTERN}' THEN try_cast({expr} AS BIGINT)
        WHEN NOT {is_integral_string(expr)} THEN NULL
        WHEN {magnitude} = 0 THEN 0L
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS BIGINT)
    END"""
