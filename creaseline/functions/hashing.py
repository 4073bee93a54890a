"""Content hashes: whole-row keys and stable document ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RFC 4122 name-space id for URLs, used for version-5 document ids.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


# Times keep their microseconds and don't depend on the session's time zone.
_EXACT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(columns: Sequence[str]) -> Column:
    """JSON text of the named columns in name order, nulls written out."""
    ordered = sorted(columns)
    return F.to_json(F.struct(*[F.col(c) for c in ordered]), _EXACT)


def row_digest(columns: Sequence[str]) -> Column:
    """64-character SHA-256 hex of a row: equal exactly when all named values are equal."""
    return F.sha2(row_json(columns), 256)


def with_row_key(df: DataFrame, name: str = "delivery_key") -> DataFrame:
    return df.withColumn(name, row_digest(df.columns))


def uuid5_url(name) -> Column:
    """RFC 4122 version-5 UUID in the URL name space of a UTF-8 string column."""
    text = F.col(name) if isinstance(name, str) else name
    h = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(text, "UTF-8")))
    variant = F.substring(F.lit("89ab89ab89ab89ab"), F.conv(F.substring(h, 17, 1), 16, 10).cast("int") + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
