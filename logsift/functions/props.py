"""Reading single properties out of an entry's property map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prop(key: str, properties: str = "properties") -> Column:
    """The struct(str, num) of a property; null when the entry lacks the key."""
    return F.try_element_at(F.col(properties), F.lit(key))


def prop_str(key: str, properties: str = "properties") -> Column:
    """A property's text value; null when absent or numeric."""
    return prop(key, properties)["str"]


def prop_num(key: str, properties: str = "properties") -> Column:
    """A property's numeric value; null when absent or text."""
    return prop(key, properties)["num"]


#: Every line of denied traffic holds this text, so others needn't be parsed to find it.
DENIED_TEXT = 'action="Denied"'


def is_denied() -> Column:
    """Denied firewall traffic: the action property is exactly the text 'Denied'."""
    return F.coalesce(prop_str("action") == "Denied", F.lit(False))
