"""Table operators shared by the master and warehouse loads."""

from marketlake.operators.keys import assign_ids, next_id
from marketlake.operators.firsts import first_per_key, keep_last_per_key
from marketlake.operators.versions import current_versions, version_ranges, match_current_version
from marketlake.operators.checks import check_columns, check_foreign_key, check_unique

__all__ = [
    "assign_ids",
    "next_id",
    "first_per_key",
    "keep_last_per_key",
    "current_versions",
    "version_ranges",
    "match_current_version",
    "check_columns",
    "check_foreign_key",
    "check_unique",
]
