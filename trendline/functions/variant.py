"""Reading loosely typed JSON feed values held as VARIANT.

A key that is absent gives SQL NULL; a key holding JSON null gives a
variant null. The helpers keep that distinction, which the feed rules need
("the default applies only if the key is absent").
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case type names reported by schema_of_variant for JSON numbers.
NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"

# Text that reads as a decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Epoch milliseconds that a timestamp, a 64-bit count of microseconds, can hold.
MAX_EPOCH_MS = 9223372036854775
MIN_EPOCH_MS = -MAX_EPOCH_MS


def field(v: Column, key: str) -> Column:
    """The value under key as VARIANT; SQL NULL when the key is absent or v is not an object."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def present(v: Column) -> Column:
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v) & vtype(v).rlike(NUMERIC_TYPES)


def is_string(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v) & (vtype(v) == F.lit("STRING"))


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def non_empty_string(v: Column) -> Column:
    """The text of a non-empty JSON string, else NULL."""
    return F.when(is_string(v) & (as_text(v) != F.lit("")), as_text(v))


def id_text(v: Column) -> Column:
    """A JSON string as is; a JSON number as its integer decimal text."""
    integral = F.try_variant_get(v, "$", "decimal(38,0)").cast("string")
    return F.when(is_json_null(v) | v.isNull(), F.lit(None).cast("string")).when(
        is_number(v), F.coalesce(integral, as_text(v))).otherwise(as_text(v))


def truthy(v: Column) -> Column:
    """JSON truthiness: non-zero number, non-empty string or container, true."""
    t = vtype(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(t.rlike(NUMERIC_TYPES), as_double(v) != F.lit(0.0))
            .when(t == F.lit("STRING"), as_text(v) != F.lit(""))
            .when(t == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
            .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .otherwise(t != F.lit("OBJECT<>")))


def epoch_ms_readable(v: Column) -> Column:
    """True when v is a JSON number of epoch milliseconds within the timestamp range."""
    ms = F.try_variant_get(v, "$", "decimal(38,3)")
    return is_number(v) & ms.isNotNull() & ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def epoch_ms_to_timestamp(v: Column) -> Column:
    """Epoch milliseconds (fractions kept to the microsecond) to a UTC instant."""
    ms = F.try_variant_get(v, "$", "decimal(38,3)")
    return F.timestamp_micros(F.round(ms * F.lit(1000)).cast("bigint"))


def is_decimal_text(v: Column) -> Column:
    return is_string(v) & as_text(v).rlike(DECIMAL_TEXT)


def number_readable(v: Column) -> Column:
    """Absent, null, a JSON number, or a string that reads as a decimal number."""
    return v.isNull() | F.is_variant_null(v) | is_number(v) | is_decimal_text(v)


def to_double(v: Column) -> Column:
    """A JSON number or decimal-number string as DOUBLE; absent or null gives NULL."""
    return F.when(is_number(v) | is_decimal_text(v), as_double(v))
