"""Schemas and limits of the topic records, the event log and the catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# One record of the cart-event topic, as a consumer receives it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The JSON body of a message. Keys are case-sensitive; productId and
# timestamp must be JSON integers. The last field receives the text of a
# body that failed to parse or held a value of the wrong type.
CORRUPT_FIELD = "_unparsed"
MESSAGE_BODY_SCHEMA = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("productId", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# The stored event log.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

# The product catalog.
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("image_url", T.StringType()),
])

PRODUCT_COLUMNS = ["product_id", "name", "description", "price", "image_url"]

# Limits of the tables the reports check against.
INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
MAX_EPOCH_SECONDS = 253402300799          # 9999-12-31 23:59:59 UTC
NAME_MAX_CHARS = 30
DESCRIPTION_MAX_CHARS = 5000
IMAGE_URL_MAX_CHARS = 255
EMAIL_MAX_CHARS = 100
PASSWORD_HASH_MAX_CHARS = 255
PRICE_ABS_LIMIT = 100000000               # DECIMAL(10,2) holds below 10^8
