"""Grouping codes derived from the commune code.

The department is a prefix of the commune code. The historical rule takes the
first two characters, which merges the three-digit overseas departments
(``971`` ... ``976``) into ``97``; the overseas rule keeps them apart.
Codes are text and compared byte by byte: ``2A`` stays ``2A`` and leading zeros
are kept. A NULL code gives a NULL department, which is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPARTMENT = "departement"

# Prefix of commune codes whose department has three characters.
OVERSEAS_PREFIX = "97"


def department(code: Column | str, width: int = 2) -> Column:
    """First ``width`` characters of the commune code."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 1, width)


def department_overseas(code: Column | str) -> Column:
    """Three characters for codes starting with ``97``, else two."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.startswith(OVERSEAS_PREFIX), F.substring(c, 1, 3)).otherwise(F.substring(c, 1, 2))


def address_id(address_ids: str | Column) -> Column:
    """The address's own identifier: what follows the first ``@a:`` up to the next space; empty if there is none."""
    return F.regexp_extract(address_ids, "@a:([^ ]*)", 1)
