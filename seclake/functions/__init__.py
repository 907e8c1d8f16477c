"""Column expressions shared by every job; all run inside the JVM."""

from seclake.functions.numbers import strict_number
from seclake.functions.paths import file_date, is_log_object, route_source
from seclake.functions.timestamps import canonical_timestamp, log_day, normalize_timestamp
from seclake.functions.vocabulary import ACTION_VOCABULARY, normalize_action
from seclake.functions.ratios import safe_ratio

__all__ = [
    "ACTION_VOCABULARY", "canonical_timestamp", "file_date", "is_log_object",
    "log_day", "normalize_action", "normalize_timestamp", "route_source",
    "safe_ratio", "strict_number",
]
