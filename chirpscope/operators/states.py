"""State codes and the address rule of the reverse-geocoder roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.operators.joins import sized_broadcast

US_COUNTRY = "United States of America"


def with_state_code(located: DataFrame, state_codes: DataFrame, country: str = US_COUNTRY) -> DataFrame:
    """Keep rows whose region is in ``country`` and whose state_name has a code; add state_code."""
    codes = sized_broadcast(state_codes.select("state_name", "state_code"))
    return located.where(F.col("country") == country).join(codes, "state_name", "inner")


def _parts(address: Column) -> Column:
    return F.split(address, ",", -1)


def address_state_name(address: Column) -> Column:
    """State name by the address rule, or null when the address cannot resolve.

    The address resolves only with more than three comma-separated parts
    whose last is exactly `` United States of America``.  If the
    second-to-last part (cut at its first ``;``, minus its first character)
    is all digits, it is a ZIP code and the state is the third-to-last
    part; otherwise the state is the second-to-last part.  The state part
    loses its first character and is otherwise kept as written.
    """
    parts = _parts(address)
    last = F.try_element_at(parts, F.lit(-1))
    second = F.try_element_at(parts, F.lit(-2))
    third = F.try_element_at(parts, F.lit(-3))
    zip_text = F.substring(F.substring_index(second, ";", 1), 2, 1 << 30)
    has_zip = zip_text.rlike(r"^[0-9]+\z")
    name = F.substring(F.when(has_zip, third).otherwise(second), 2, 1 << 30)
    resolves = (F.size(parts) > 3) & (last == F.lit(" " + US_COUNTRY))
    return F.when(resolves, name)


def resolve_addresses(rows: DataFrame, state_codes: DataFrame, address: str = "address") -> DataFrame:
    """Add state_name and state_code; rows that do not resolve to a known code are dropped."""
    codes = sized_broadcast(state_codes.select("state_name", "state_code"))
    named = rows.withColumn("state_name", address_state_name(F.col(address))).where(F.col("state_name").isNotNull())
    return named.join(codes, "state_name", "inner")
