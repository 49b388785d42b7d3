"""Transaction messages: strict CSV payload parsing and quarantine.

A payload is comma-separated text with double-quote quoting and exactly three
fields: ``account_id`` (optional '-' and ASCII digits, 64-bit), ``amount``
(empty for null, or an integer like the id) and ``transaction_time``
(``yyyy-MM-dd HH:mm:ss`` with an optional 1 to 3 digit fraction, a real
calendar time, read as UTC).  Parsing is regular expressions and casts, so it
runs in generated JVM code for batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.numbers import PLAIN_SIGNED_INTEGER, strict_long

# One CSV field: a double-quoted field with "" as an escaped quote, or unquoted text without commas or quotes.
# Possessive repeats keep the matcher from recursing once per character.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
PAYLOAD = rf"\A{_FIELD},{_FIELD},{_FIELD}\z"
TIME_TEXT = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,3}))?\z"

TXN_COLUMNS = ("topic_partition", "msg_offset", "broker_ts", "account_id", "amount", "transaction_time")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substr(field, F.lit(2)), r'"$', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed payload in struct column ``p``
    (``valid, account_id, amount, transaction_time``).

    The parse runs in stages of named columns, so each regular expression is
    evaluated once per message.
    """
    shaped = messages.select(
        "*", F.coalesce(F.col("payload").rlike(PAYLOAD), F.lit(False)).alias("_shaped"),
        *[F.regexp_extract(F.col("payload"), PAYLOAD, i).alias(f"_f{i}") for i in (1, 2, 3)])
    unquoted = shaped.select(
        *messages.columns, "_shaped", *[_unquote(F.col(f"_f{i}")).alias(f"_v{i}") for i in (1, 2, 3)])
    typed = unquoted.select(
        *messages.columns, "_shaped", "_v2",
        strict_long(F.col("_v1"), PLAIN_SIGNED_INTEGER).alias("_account"),
        strict_long(F.col("_v2"), PLAIN_SIGNED_INTEGER).alias("_amount"),
        F.when(F.col("_v3").rlike(TIME_TEXT), F.col("_v3")).alias("_time_text"))
    timed = typed.select(
        *messages.columns, "_shaped", "_v2", "_account", "_amount",
        F.regexp_extract(F.col("_time_text"), TIME_TEXT, 1).alias("_whole"),
        F.regexp_extract(F.col("_time_text"), TIME_TEXT, 2).alias("_frac"))
    base = F.try_to_timestamp(F.concat(F.col("_whole"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    micros = F.when(F.col("_frac") == "", F.lit(0)).otherwise(F.rpad(F.col("_frac"), 6, "0").cast("long"))
    stamped = timed.select(*messages.columns, "_shaped", "_v2", "_account", "_amount",
                           F.timestamp_micros(F.unix_micros(base) + micros).alias("_ts"))
    valid = (F.col("_shaped") & F.col("_account").isNotNull()
             & ((F.col("_v2") == "") | F.col("_amount").isNotNull()) & F.col("_ts").isNotNull())
    return stamped.select(*messages.columns, F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"), F.col("_account").alias("account_id"),
        F.col("_amount").alias("amount"), F.col("_ts").alias("transaction_time")).alias("p"))


def parse_once(messages: DataFrame) -> DataFrame:
    """Classified messages for caching, which the functions below take like plain ones; payloads are kept of malformed ones only."""
    parsed = classify_messages(messages)
    return parsed.select("topic_partition", "msg_offset", "broker_ts", F.when(~F.col("p.valid"), F.col("payload")).alias("payload"), "p")


def _classified(messages: DataFrame) -> DataFrame:
    return messages if "p" in messages.columns else classify_messages(messages)


def valid_transactions(messages: DataFrame) -> DataFrame:
    """Typed transactions of the valid messages, with their message position."""
    parsed = _classified(messages)
    row = F.struct("topic_partition", "msg_offset", "broker_ts", F.col("p.account_id").alias("account_id"),
                   F.col("p.amount").alias("amount"), F.col("p.transaction_time").alias("transaction_time"))
    return parsed.select(F.inline(F.filter(F.array(row), lambda _r: F.col("p.valid"))))


def parse_errors(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a valid transaction, payload unchanged."""
    parsed = _classified(messages)
    row = F.struct("topic_partition", "msg_offset", "payload")
    return parsed.select(F.inline(F.filter(F.array(row), lambda _r: ~F.col("p.valid"))))


def fail_on_invalid(messages: DataFrame) -> DataFrame:
    """Valid transactions; the job fails at the first malformed message."""
    parsed = _classified(messages)
    failure = F.raise_error(F.concat(
        F.lit("malformed transaction message at partition "), F.col("topic_partition").cast("string"),
        F.lit(" offset "), F.col("msg_offset").cast("string"), F.lit(": "), F.col("payload")))
    checked = F.when(~F.col("p.valid"), failure).otherwise(F.lit(True))
    row = F.struct("topic_partition", "msg_offset", "broker_ts", F.col("p.account_id").alias("account_id"),
                   F.col("p.amount").alias("amount"), F.col("p.transaction_time").alias("transaction_time"))
    return parsed.select(F.inline(F.filter(F.array(row), lambda _r: checked)))
