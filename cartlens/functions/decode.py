"""Decoding of cart-event messages.

A message body is UTF-8 JSON ``{"action", "productId", "email", "timestamp"}``.
Bodies come dirty: truncated or invalid JSON, arrays, empty values, ids sent as
strings or fractions, millisecond timestamps. Decoding never drops a record:
unusable parts become null and the record is flagged ``is_malformed``.

Rules:

* keys are case-sensitive; other keys are ignored; a missing key or JSON null
  gives null (a key spelled ``ProductID`` is simply missing);
* ``action`` and ``email`` take any JSON scalar as text (``42`` gives ``'42'``);
* ``product_id`` is ``productId`` when it is a JSON integer in the 32-bit range;
* ``epoch_s`` is ``timestamp`` when it is a JSON integer from 0 to
  253402300799 (the end of year 9999), and ``event_ts`` is that instant;
* a body is malformed when it is null, empty, not JSON or not an object, or
  when ``productId`` or ``timestamp`` is present and non-null but unusable.

Everything runs as one ``from_json`` with a fixed schema; Spark fills the
corrupt-record field when a body fails to parse or a typed field has the
wrong JSON type, and keeps the fields that did convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.schemas import (
    CORRUPT_FIELD,
    INT32_MAX,
    INT32_MIN,
    MAX_EPOCH_SECONDS,
    MESSAGE_BODY_SCHEMA,
)

# Strict JSON: Spark's parser otherwise accepts single quotes and NaN.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

DECODED_COLUMNS = ["action", "product_id", "email", "epoch_s", "event_ts", "is_malformed"]


def event_time(epoch_s: Column | str) -> Column:
    """Epoch seconds as a timestamp instant (independent of the session zone)."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.timestamp_seconds(c)


def parse_body(value: Column | str = "value") -> Column:
    """The parsed body struct of a binary or text ``value`` column."""
    c = F.col(value) if isinstance(value, str) else value
    return F.from_json(c.cast("string"), MESSAGE_BODY_SCHEMA, JSON_OPTIONS)


def is_json(value: Column | str = "value") -> Column:
    """Whether a body is one JSON value and nothing else.

    The parser stops at the end of the first value. So the body is put inside
    an array in front of its own hash: text behind the value breaks the array,
    and a body that closes the array itself can't name its hash.
    """
    c = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(c).cast("string")
    wrapped = F.concat(F.lit("["), c.cast("string"), F.lit(',"'), mark, F.lit('"]'))
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    parts = F.from_json(wrapped, "array<string>", options)
    return F.coalesce(F.exists(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == mark)), F.lit(False))


def once(column: Column) -> Column:
    """``column`` as a projection that the optimizer can't copy into every place that uses it."""
    return F.explode(F.array(column))


def _as_written(field: Column, key: str, body: Column) -> Column:
    """A scalar field as text; numbers with a fraction or exponent keep the spelling they have in ``body``."""
    numbers = F.regexp_extract_all(body, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda n: n.try_cast("double") == field.try_cast("double"))
    return F.when(field.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(F.try_element_at(same, F.lit(-1)), field)).otherwise(field)


def decode_messages(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode every row of ``df``; one output row per input row.

    Returns the ``keep`` columns (default: every input column except
    ``value``) followed by ``action, product_id, email, epoch_s, event_ts,
    is_malformed``.
    """
    keep = [c for c in df.columns if c != value] if keep is None else keep
    body = "__body"
    text = F.col(value).cast("string")
    fields = parse_body(value)
    exact = F.transform(F.array(fields), lambda b: F.when(b.isNotNull(), b.withField(
        "action", _as_written(b["action"], "action", text)).withField("email", _as_written(b["email"], "email", text))))
    parsed = df.select(*keep, once(F.when(is_json(value), F.get(exact, F.lit(0)))).alias(body))
    pid = F.col(f"{body}.productId")
    ts = F.col(f"{body}.timestamp")
    pid_ok = pid.between(INT32_MIN, INT32_MAX)
    ts_ok = ts.between(0, MAX_EPOCH_SECONDS)
    epoch_s = F.when(ts_ok, ts)
    malformed = (
        F.col(body).isNull()
        | F.col(f"{body}.{CORRUPT_FIELD}").isNotNull()
        | (pid.isNotNull() & ~pid_ok)
        | (ts.isNotNull() & ~ts_ok)
    )
    return parsed.select(
        *keep,
        F.col(f"{body}.action").alias("action"),
        F.when(pid_ok, pid).alias("product_id"),
        F.col(f"{body}.email").alias("email"),
        epoch_s.alias("epoch_s"),
        event_time(epoch_s).alias("event_ts"),
        malformed.alias("is_malformed"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset).

    Overlapping exports deliver the same record twice, whole, so copies agree
    on every column and a hash ``distinct`` over the (narrow) columns keeps one.
    Identical bodies at different offsets are separate records and stay.
    """
    return records.distinct()


def decode_records(messages: DataFrame, fields: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Decode topic records, one row per distinct (topic_partition, msg_offset).

    ``fields`` picks the decoded columns to return (all by default) and
    ``keep`` the record columns besides the key (default: publish_ts).
    Decoding runs before the de-duplication and only the chosen columns take
    part in it, so the shuffle carries a few small values per record, never
    the message bodies.
    """
    keys = ["topic_partition", "msg_offset"]
    keep = ["publish_ts"] if keep is None else keep
    decoded = decode_messages(messages, keep=keys + keep)
    chosen = DECODED_COLUMNS if fields is None else fields
    return distinct_records(decoded.select(*keys, *keep, *chosen))


# Reference SQL (DuckDB) for the decoded records: one row per distinct
# (topic_partition, msg_offset) with the fields and flag defined above.
DECODED_RECORDS_SQL = """
records AS (
    SELECT DISTINCT topic_partition, msg_offset, publish_ts, value FROM tracking_messages
),
bodies AS (
    SELECT topic_partition, msg_offset, publish_ts, value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS body
    FROM records
),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS obj
    FROM bodies
),
typed AS (
    SELECT *,
           json_type(obj, '$.productId') AS pid_type,
           json_type(obj, '$.timestamp') AS ts_type,
           CASE WHEN json_type(obj, '$.productId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obj, '$.productId') AS BIGINT) END AS pid_int,
           CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obj, '$.timestamp') AS BIGINT) END AS ts_int
    FROM objects
),
decoded AS (
    SELECT topic_partition, msg_offset, publish_ts, value,
           json_extract_string(obj, '$.action') AS action,
           CASE WHEN pid_int BETWEEN -2147483648 AND 2147483647 THEN pid_int END AS product_id,
           json_extract_string(obj, '$.email') AS email,
           CASE WHEN ts_int BETWEEN 0 AND 253402300799 THEN ts_int END AS epoch_s,
           CASE WHEN ts_int BETWEEN 0 AND 253402300799 THEN to_timestamp(ts_int) END AS event_ts,
           (obj IS NULL
            OR (pid_type IS NOT NULL AND pid_type <> 'NULL'
                AND NOT coalesce(pid_int BETWEEN -2147483648 AND 2147483647, false))
            OR (ts_type IS NOT NULL AND ts_type <> 'NULL'
                AND NOT coalesce(ts_int BETWEEN 0 AND 253402300799, false))) AS is_malformed,
           obj, pid_type, ts_type, pid_int, ts_int
    FROM typed
)"""

# Reference SQL for the decode job itself: one row per topic row, repeats kept.
DECODE_MESSAGES_SQL = "WITH " + DECODED_RECORDS_SQL.replace(
    "SELECT DISTINCT topic_partition, msg_offset, publish_ts, value FROM tracking_messages",
    "SELECT topic_partition, msg_offset, publish_ts, value FROM tracking_messages",
) + """
SELECT topic_partition, msg_offset, action, product_id, email, epoch_s, event_ts, is_malformed
FROM decoded"""


def with_decoded(sql: str) -> str:
    """Prefix reference SQL with the decoded-records CTEs."""
    return "WITH " + DECODED_RECORDS_SQL + "\n" + sql
