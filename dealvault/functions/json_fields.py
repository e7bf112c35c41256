"""Readers for fields of a JSON change image held as a Spark VARIANT.

Parsing into VARIANT keeps JSON numbers exact (``250000.00`` stays a decimal),
so money never passes through binary floating point, and each field can be
checked for its JSON type before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealvault.schemas import MONEY

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
JSON_OBJECT_TEXT = r"^\s*\{"
ROOT = "$[0]"  # where ``parse`` puts the value


def parse(value: Column) -> Column:
    """The JSON text as the only member of a VARIANT array (``$[0]``); null when it does not parse.

    Parsing stops after the first value and ignores what follows. Inside
    brackets a second value or other text shows up, so one parse gives both the
    value and whether it stands alone.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def is_object_text(value: Column, parsed: Column) -> Column:
    """True when the whole text is a single JSON object; ``parsed`` is that of ``parse``.

    Text that closes the bracket itself hides what follows it; inside an object
    that fails.
    """
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    closed = ~value.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return parsed.isNotNull() & value.rlike(JSON_OBJECT_TEXT) & alone & closed


def get(obj: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(obj, f"{ROOT}.{name}", type_)


def kind(obj: Column, name: str) -> Column:
    """JSON type of a field (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``VOID``, ``OBJECT<...>``)."""
    return F.schema_of_variant(get(obj, name))


def present(obj: Column, name: str) -> Column:
    """The field exists and is not JSON null."""
    v = get(obj, name)
    return v.isNotNull() & ~F.is_variant_null(v)


def non_empty_object(obj: Column, name: str) -> Column:
    """The field is a JSON object with at least one member (anything else reads as no map)."""
    members = F.try_variant_get(obj, f"{ROOT}.{name}", "map<string,variant>")
    return F.coalesce(F.size(members) > 0, F.lit(False))


def struct_type(types: dict[str, str]) -> str:
    return "struct<" + ",".join(f"`{n}`:{t}" for n, t in types.items()) + ">"


def members(obj: Column, types: dict[str, str]) -> Column:
    """The named members of the object as a struct of the given types in one lookup
    (members that are absent or of another type are null, others are ignored)."""
    return F.try_variant_get(obj, ROOT, struct_type(types))


def integer(obj: Column, name: str) -> Column:
    """A JSON integer, or a text of digits with optional sign, that fits a bigint."""
    k = kind(obj, name)
    text = get(obj, name, "string")
    return (
        F.when(k.isin(*INTEGER_KINDS), get(obj, name, "bigint"))
        .when((k == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def money(obj: Column, name: str) -> Column:
    """A JSON number, or a plain decimal text, as decimal(18,2); else null."""
    k = kind(obj, name)
    text = get(obj, name, "string")
    number = k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return (
        F.when(number, get(obj, name, "decimal(18,2)"))
        .when((k == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))
    )


def timestamp_text(obj: Column, name: str) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` text field as a timestamp in the session zone (UTC)."""
    return F.try_to_timestamp(get(obj, name, "string"), F.lit("yyyy-MM-dd HH:mm:ss"))


# Readers of a single field already pulled out as a VARIANT value.


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def present_value(v: Column) -> Column:
    """The field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def as_type(v: Column, type_: str) -> Column:
    return F.try_variant_get(v, "$", type_)


def integer_value(v: Column) -> Column:
    """A JSON integer, or a text of digits with optional sign, that fits a bigint."""
    k = _kind(v)
    text = as_type(v, "string")
    return F.when(k.isin(*INTEGER_KINDS), as_type(v, "bigint")).when(
        (k == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )


def money_value(v: Column) -> Column:
    """A JSON number, or a plain decimal text, as decimal(18,2); else null."""
    k = _kind(v)
    text = as_type(v, "string")
    number = k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(number, as_type(v, "decimal(18,2)")).when(
        (k == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast(MONEY)
    )


def timestamp_value(text: Column) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` text as a timestamp in the session zone (UTC)."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
