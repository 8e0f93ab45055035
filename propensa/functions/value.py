"""Contact value score (TLV), combining propensity, contact probability, amount and campaign freshness."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from propensa.functions.sql import sql_string_list

# Weight per campaign freshness group, with a default for rows outside these groups.
FRESHNESS_WEIGHTS = {"G1": 0.066, "G2": 0.028, "G3": 0.022, "G4": 0.008}
DEFAULT_FRESHNESS = 0.004
OTHER_SEGMENT = "other"

# Defaults for a non-numeric contact probability or amount.
DEFAULT_CONTACT = 0.000001
DEFAULT_AMOUNT = 0.0


def freshness_segment(group: str) -> Column:
    """Return the freshness group if it is in ``FRESHNESS_WEIGHTS``, otherwise ``other``."""
    return expr(
        f"if({group} IN ({sql_string_list(FRESHNESS_WEIGHTS)}), {group}, '{OTHER_SEGMENT}')"
    )


def freshness_weight(group: str) -> Column:
    """Look up the weight of a campaign freshness group."""
    cases = " ".join(
        f"WHEN '{name}' THEN {weight!r}D" for name, weight in FRESHNESS_WEIGHTS.items()
    )
    return expr(f"CASE {group} {cases} ELSE {DEFAULT_FRESHNESS!r}D END")


def value_score(score: str, contact_prob: str, amount: str, freshness: str) -> Column:
    """Compute ``score * contact_prob * ln(amount + 1) * freshness`` from numeric columns; null if undefined."""
    # Spark returns null for ln(0), but an amount of -1 must rank lowest instead.
    log_amount = f"if({amount} = -1, double('-infinity'), ln({amount} + 1))"
    return expr(f"nanvl({score} * {contact_prob} * {log_amount} * {freshness}, NULL)")
