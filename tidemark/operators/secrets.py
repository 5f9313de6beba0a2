"""Credential markers in serialised settings or any text column.

Each pattern is a case-insensitive Java regular expression evaluated with
``rlike`` on the whole text; only the labels of the patterns that occur are
returned, never the matched text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credential-bearing patterns, by label, matched anywhere and ignoring case.
SECRET_PATTERNS = {
    "shared_access_key": r"SharedAccessKey\s*=",
    "shared_access_signature": r"SharedAccessSignature",
    "sb_endpoint": r"Endpoint=sb://",
    "account_key": r"AccountKey\s*=",
    "sasl_jaas_config": r"sasl\.jaas\.config",
    "kafka_sasl": r"kafka\.sasl",
    "client_secret": r"client[_-]?secret",
    "sas_token": r"sas[_-]?token",
}


def secret_labels(column: str):
    text = F.col(column)
    hits = [F.when(F.coalesce(text.rlike(f"(?i){p}"), F.lit(False)), F.lit(label)) for label, p in SECRET_PATTERNS.items()]
    return F.array_sort(F.array_compact(F.array(*hits)))


def secret_scan(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """Rows whose ``column`` holds at least one credential marker, with the labels found."""
    return df.select(*keep, secret_labels(column).alias("labels")).where(F.size("labels") > 0)
