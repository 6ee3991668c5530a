"""Labels for the secret scan's findings, for corpora that nobody has labelled.

They are made from the candidates by their form. Access keys,
prefixed tokens and signed web tokens count as secrets wherever they stand;
hexadecimal and mixed keys after a credential's name, and passwords of letters
and digits after theirs. Words, plain numbers, paths and names of hosts or
mailboxes count as false positives. All others stay without a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm import secret_scan

#: Forms that only credentials have.
ISSUED = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35}|gh[pousr]_[0-9A-Za-z]{36,}|github_pat_[0-9A-Za-z_]{20,}"
    r"|glpat-[0-9A-Za-z_-]{20,}|xox[abeprs]-[0-9A-Za-z-]{10,}|[sr]k_(live|test)_[0-9A-Za-z]{16,}|sk-[0-9A-Za-z_-]{20,}"
    r"|eyJ[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+)$"
)
HEXADECIMAL = r"^[0-9A-Fa-f]{32,}$"
MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[0-9A-Za-z+/_~-]{20,}$"
PASSWORD = r"^(?=.*[A-Za-z])(?=.*[0-9])[0-9A-Za-z+/_.~-]{6,}$"
#: Words, also joined ones, hosts, mailboxes and paths; then numbers, dates and versions.
HARMLESS = r"^(?=.{1,500}$)([/~._-]*([A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z]))+[/_-]*$|^[0-9+/_.~-]+$|^[0-9A-Za-z.-]+\.[a-z]{2,6}$"


def label(value: Column, before: Column) -> Column:
    """1 for a secret, 0 for what is surely none, null for what the form does not tell."""
    named = before.rlike(secret_scan.NAMES) & (value.rlike(HEXADECIMAL) | value.rlike(MIXED))
    password = before.rlike("(?i)(passw|pwd)") & value.rlike(PASSWORD)
    return F.when(value.rlike(ISSUED) | named | password, 1).when(value.rlike(HARMLESS), 0)
