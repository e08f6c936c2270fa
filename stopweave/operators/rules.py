"""The ten validation rules, expressed as one projection over a record's fields.

Every rule turns its raw string into a typed value and a violation flag:

* eight numeric fields use the lenient number rule; the identifiers
  ``trip_id``, ``route_number`` and ``vehicle_number`` must also be whole
  BIGINT values;
* ``direction`` must parse to 0 (``Out``) or 1 (``Back``);
* ``service_key`` is stripped and upper-cased: ``S`` is ``Saturday``, ``U`` is
  ``Sunday`` and everything else, missing included, is ``Weekday``. It never
  fails at record level.

An absent member fails its rule. Flags are packed into an integer bit mask
(bit ``i`` for rule ``i`` of :data:`~stopweave.config.RULE_ORDER`) so that a
batch's verdict is a single ``bit_or`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import KEY_FIELDS, NUMERIC_FIELDS, RULE_ORDER, SERVICE_KEY_DEFAULT, SERVICE_KEY_LABELS
from ..functions.numbers import key_value, number_value
from ..functions.text import ustrip

RULE_BIT = {name: 1 << i for i, name in enumerate(RULE_ORDER)}
ALL_RULES_MASK = (1 << len(RULE_ORDER)) - 1


def field(fields: Column, name: str) -> Column:
    """Raw string of a member, null when absent or JSON null."""
    return F.try_element_at(fields, F.lit(name))


def typed_value(fields: Column, name: str) -> Column:
    """Typed value of a numeric field (BIGINT for identifiers, DOUBLE otherwise)."""
    raw = field(fields, name)
    return key_value(raw) if name in KEY_FIELDS else number_value(raw)


def direction_label(raw: Column) -> Column:
    n = number_value(raw)
    return F.when(n == 0, F.lit("Out")).when(n == 1, F.lit("Back"))


def service_key_label(raw: Column) -> Column:
    code = F.upper(ustrip(raw))
    out = F.when(code == "S", F.lit(SERVICE_KEY_LABELS["S"])).when(code == "U", F.lit(SERVICE_KEY_LABELS["U"]))
    return out.otherwise(F.lit(SERVICE_KEY_DEFAULT))


def typed_columns(fields: Column) -> dict[str, Column]:
    """Typed value of each known field, keyed by field name."""
    out = {name: typed_value(fields, name) for name in NUMERIC_FIELDS}
    out["direction"] = direction_label(field(fields, "direction"))
    out["service_key"] = service_key_label(field(fields, "service_key"))
    return out


def violation_mask(typed: dict[str, Column]) -> Column:
    """Bit mask of the rules a record breaks, from its typed columns."""
    mask = F.lit(0)
    for name in RULE_ORDER:
        if name == "service_key":
            continue
        mask = mask + F.when(typed[name].isNull(), F.lit(RULE_BIT[name])).otherwise(F.lit(0))
    return mask


def presence_mask(fields: Column) -> Column:
    """Bit mask of the known fields a record carries as members (JSON null counts)."""
    mask = F.lit(0)
    for name in RULE_ORDER:
        mask = mask + F.when(F.map_contains_key(fields, F.lit(name)), F.lit(RULE_BIT[name])).otherwise(F.lit(0))
    return mask


def rule_names(mask: Column) -> Column:
    """Names of the rules whose bits are set, in rule order."""
    return F.array_compact(
        F.array(*[F.when((mask.bitwiseAND(F.lit(RULE_BIT[n]))) != 0, F.lit(n)) for n in RULE_ORDER])
    )


def first_rule(mask: Column) -> Column:
    """First rule, in rule order, whose bit is set; null for an empty mask."""
    out = None
    for name in RULE_ORDER:
        cond = mask.bitwiseAND(F.lit(RULE_BIT[name])) != 0
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
