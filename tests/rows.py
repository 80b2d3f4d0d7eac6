"""Small address rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import DataFrame, SparkSession

from snapdelta.functions.columns import ADDRESS_PAYLOAD

SCHEMA = ", ".join(f"`{c}` string" for c in ADDRESS_PAYLOAD)


def address(key: str | None, commune: str | None, numero: str, **values) -> dict:
    """One made-up address: fixed invented constants except the given fields."""
    row = {c: None for c in ADDRESS_PAYLOAD}
    row.update(
        uid_adresse=f" @a:{key} @v:street @c:{commune}",
        cle_interop=key,
        commune_insee=commune,
        commune_nom="Saint-Étienne-d'Essai",
        voie_nom="rue des Essais",
        numero=numero,
        position="entrée",
        x="100.5",
        y="200.25",
        long="4.123456",
        lat="45.5",
        source="commune",
        date_der_maj="2024-01-01",
        certification_commune="1",
    )
    row.update(values)
    return row


def frame(spark: SparkSession, rows: list[dict], columns=ADDRESS_PAYLOAD) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))


def write_csv(folder: str, name: str, rows: list[dict], columns=ADDRESS_PAYLOAD, compress: bool = False) -> str:
    """A delivered dump file: header, ';' separated, NULL as an empty field, no final newline."""
    os.makedirs(folder, exist_ok=True)
    lines = [";".join(columns)] + [";".join("" if r.get(c) is None else r[c] for c in columns) for r in rows]
    text = "\n".join(lines)
    path = os.path.join(folder, name + (".csv.gz" if compress else ".csv"))
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path
