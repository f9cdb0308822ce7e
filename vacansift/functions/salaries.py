"""Parse amounts and pay periods from free-text salaries."""

from vacansift.functions.text import collapse_whitespace

# Number of pay periods in a year of full-time work.
PERIODS_PER_YEAR = {
    "hourly": 2080,
    "daily": 260,
    "weekly": 52,
    "biweekly": 26,
    "monthly": 12,
    "annually": 1,
}

_AMOUNT_PATTERN = r"\$[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
_PAY_PATTERN = (
    f"(?i){_AMOUNT_PATTERN}(?: to {_AMOUNT_PATTERN})? (?:{'|'.join(PERIODS_PER_YEAR)})"
)


def extract_pay_terms(salary: str) -> str:
    """Extract the first match like '$20 hourly' or '$20 to $24.50 hourly' as an array of amounts and period."""
    pay_match = f"regexp_substr({collapse_whitespace(salary)}, r'{_PAY_PATTERN}')"
    return f"split(regexp_replace(lower({pay_match}), '[$,]| to', ''), ' ')"


def parse_pay_range(terms: str) -> dict[str, str]:
    """Build expressions for `low`, `high`, `period` and the annualized midpoint `annual` from `extract_pay_terms`."""
    first_amount = f"double(element_at({terms}, 1))"
    last_amount = f"double(element_at({terms}, -2))"
    period = f"element_at({terms}, -1)"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {multiplier}"
        for name, multiplier in PERIODS_PER_YEAR.items()
    )
    return {
        "low": f"least({first_amount}, {last_amount})",
        "high": f"greatest({first_amount}, {last_amount})",
        "period": period,
        "annual": f"({first_amount} + {last_amount}) / 2 * CASE {period} {when_clauses} END",
    }
