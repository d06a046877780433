"""Parsing and validating raw catalog feed fields (all arrive as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schemas import (
    DESCRIPTION_MAX_CHARS,
    IMAGE_URL_MAX_CHARS,
    NAME_MAX_CHARS,
    PRICE_ABS_LIMIT,
)

ID_PATTERN = r"^[0-9]{1,18}\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def clean_id(raw: Column) -> Column:
    """Blanks trimmed, then one pair of enclosing single quotes removed."""
    return F.regexp_replace(F.trim(raw), r"^'(.*)'\z", "$1")


def parsed_id(raw: Column) -> Column:
    """The integer id, or null when the cleaned text is not 1 to 18 digits."""
    cleaned = clean_id(raw)
    return F.when(cleaned.rlike(ID_PATTERN), cleaned.cast("long"))


def price_text(raw: Column) -> Column:
    return F.trim(raw)


def price_is_number(raw: Column) -> Column:
    return price_text(raw).rlike(PRICE_PATTERN)


def rounded_price(raw: Column) -> Column:
    """The price rounded half away from zero to cents, as DECIMAL(38,2); null if not a number."""
    # Digits behind the third can't change the result, but a cast would round them first.
    short = F.regexp_replace(price_text(raw), r"(\.[0-9]{3})[0-9]+\z", "$1")
    exact = F.when(price_is_number(raw), short.try_cast("decimal(38,3)"))
    return F.round(exact, 2)


def price_out_of_range(raw: Column) -> Column:
    """A number whose cents-rounded value is at least 10^8 in absolute value.

    Numbers too long for the exact parse are out of range by size.
    """
    rounded = rounded_price(raw)
    return price_is_number(raw) & (rounded.isNull() | (F.abs(rounded) >= F.lit(PRICE_ABS_LIMIT)))


def feed_rejection_reason(df_cols: dict[str, Column]) -> Column:
    """The first catalog rule a feed line breaks, or null when it is valid."""
    c = df_cols
    cleaned = clean_id(c["product_id"])
    price = price_text(c["price"])
    return (
        F.when(c["product_id"].isNull() | (cleaned == ""), F.lit("product_id_missing"))
        .when(~cleaned.rlike(ID_PATTERN), F.lit("product_id_not_integer"))
        .when(c["name"].isNull(), F.lit("name_null"))
        .when(F.length(c["name"]) > NAME_MAX_CHARS, F.lit("name_too_long"))
        .when(F.length(c["description"]) > DESCRIPTION_MAX_CHARS, F.lit("description_too_long"))
        .when(F.length(c["image_url"]) > IMAGE_URL_MAX_CHARS, F.lit("image_url_too_long"))
        .when(c["price"].isNull() | (price == ""), F.lit("price_missing"))
        .when(~price_is_number(c["price"]), F.lit("price_not_number"))
        .when(price_out_of_range(c["price"]), F.lit("price_out_of_range"))
    )
