"""Encoding stored events as wire messages (the inverse of decoding)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADD_TO_CART = "add_to_cart"


def wire_message(action: Column | str = ADD_TO_CART) -> Column:
    """The compact JSON message of a row: action, productId, email, timestamp.

    Keys come in that order without spaces; nulls are written as explicit
    ``null``; email is a JSON string with non-ASCII characters and blanks kept;
    timestamp is whole epoch seconds. Decoding the value gives back
    product_id, email and event_ts. ``action`` is one text for all rows, or a
    column with the action of each.
    """
    body = F.struct(
        (F.lit(action) if isinstance(action, str) else action).alias("action"),
        F.col("product_id").cast("long").alias("productId"),
        F.col("email").alias("email"),
        F.unix_seconds(F.col("event_ts")).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_events(log: DataFrame, action: Column | str = ADD_TO_CART) -> DataFrame:
    """One wire message per row, in column ``value``."""
    return log.select(wire_message(action).alias("value"))
