"""Column expressions: time conversion, calendar fields and text normalisation."""

from encore.functions.calendar import (
    calendar_fields,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
    timestamp_from_text,
    timestamp_to_text,
)
from encore.functions.text import known_user, normalize_title, platform_of
