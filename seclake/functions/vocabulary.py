"""Decision-word vocabulary: one spelling for allow, deny, success and failure.

Firewall and flow logs carry an `action`, VPN logs a `status`. Words are
upper-cased with full Unicode case mapping and then unified; white space is
significant, so ` deny` becomes ` DENY` and matches no report filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seclake.functions.sqltext import ident, present, text

# Upper-cased decision word -> unified word. Words not listed keep their
# upper-cased spelling (RESET, SESSION_START, SESSION_END, QUARANTINE, ...).
ACTION_VOCABULARY = {
    "ACCEPT": "ALLOW",
    "REJECT": "DENY", "DROP": "DENY",
    "AUTH_SUCCESS": "SUCCESS",
    "AUTH_FAIL": "FAIL",
}

# Unified words the reports filter on.
ALLOW, DENY, DROP, RESET, SUCCESS, FAIL = "ALLOW", "DENY", "DROP", "RESET", "SUCCESS", "FAIL"


def normalize_action_sql(x: str) -> str:
    """SQL that upper-cases decision word `x` and unifies it; a literal-keyed
    CASE that stays inside generated code. Null and empty give null."""
    upper = f"upper({present(x)})"
    whens = " ".join(f"WHEN {text(word)} THEN {text(unified)}" for word, unified in ACTION_VOCABULARY.items())
    return f"CASE {upper} {whens} ELSE {upper} END"


def normalize_action(col: str) -> Column:
    """Unified decision word of column `col`. Applying it twice changes nothing."""
    return F.expr(normalize_action_sql(ident(col)))
