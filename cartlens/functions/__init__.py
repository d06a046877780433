"""Column expressions shared by batch jobs and streams."""

from cartlens.functions.emails import canonical_email
from cartlens.functions.dates import utc_date
from cartlens.functions.decode import decode_messages, decode_records, distinct_records

__all__ = ["canonical_email", "utc_date", "decode_messages", "decode_records", "distinct_records"]
