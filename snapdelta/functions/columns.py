"""Column names shared by every job.

The address register is delivered as 19 nullable text columns. The key and the
commune code are the only names the jobs rely on; everything else is carried as
opaque payload, so the defaults below can be overridden by callers keyed on other
tables.
"""

from __future__ import annotations

from collections.abc import Iterable

# The 19 payload columns of an address dump, in delivery order.
ADDRESS_PAYLOAD: tuple[str, ...] = (
    "uid_adresse",
    "cle_interop",
    "commune_insee",
    "commune_nom",
    "commune_deleguee_insee",
    "commune_deleguee_nom",
    "voie_nom",
    "lieudit_complement_nom",
    "numero",
    "suffixe",
    "position",
    "x",
    "y",
    "long",
    "lat",
    "cad_parcelles",
    "source",
    "date_der_maj",
    "certification_commune",
)

# Natural key of an address and the code the reports group on.
ADDRESS_KEY: tuple[str, ...] = ("cle_interop",)
COMMUNE_CODE = "commune_insee"

# Postal-address key: commune, street name, number and suffix.
POSTAL_KEY: tuple[str, ...] = ("commune_insee", "voie_nom", "numero", "suffixe")

# Columns the store adds next to the payload. Input payloads may not use them.
HASH = "hash_value"
OPERATION = "operation"
DAY = "day"
RESERVED: frozenset[str] = frozenset({HASH, OPERATION, DAY})

# Operation literals of the change log.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Helper column holding the (possibly composite) key as one struct. Struct
# equality treats NULL fields as equal, so a NULL key is one ordinary key, and a
# single column lets joins reuse the partitioning of the deduplication.
KEY_STRUCT = "__snapdelta_key"

# Columns of a delivered dump and of the delivery manifest.
FILE_ID = "file_id"
DUMP_DAY = "dump_day"
SHARD = "shard"
RECEIVED_AT = "received_at"


def qcol(name: str, qualifier: str | None = None):
    """Column reference that is safe for any name, dots and backticks included."""
    from pyspark.sql import functions as F

    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{qualifier}.{quoted}" if qualifier else quoted)


def qcols(names: Iterable[str]) -> list:
    return [qcol(n) for n in names]


def payload_of(columns: Iterable[str], extra: Iterable[str] = ()) -> list[str]:
    """Columns of a table that are payload: everything but store and delivery metadata."""
    drop = set(RESERVED) | {FILE_ID, KEY_STRUCT} | set(extra)
    return [c for c in columns if c not in drop]

