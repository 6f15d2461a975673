"""Event envelope: header, business keys, payload, and message encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest.functions.values import format_instant
from ledgernest.operators.projections import CONTRACT_FIELDS
from ledgernest.profiles import EVENT_TIME_PATTERN, TYPED, Profile

DEFAULT_EVENT_TYPE = "Contract"
MAJOR_SCHEMA_VERSION = 1
MINOR_SCHEMA_VERSION = 0


def random_event_id() -> Column:
    """A random version-4 UUID per row, lower-case."""
    return F.expr("uuid()")


def event_header(
    event_id: Column | None = None,
    event_time: Column | None = None,
    zone: str = "UTC",
) -> Column:
    """Header struct built from the metadata columns of :func:`attach_metadata`.

    ``event_id`` defaults to a random UUID per row and ``event_time`` to the
    query's start instant, which is one value for every row of the query.
    Tests and replays pass fixed columns instead.
    """
    event_id = random_event_id() if event_id is None else event_id
    event_time = F.current_timestamp() if event_time is None else event_time
    return F.struct(
        event_id.alias("eventIdentifier"),
        F.col("eventType"),
        F.col("majorSchemaVersion"),
        F.col("minorSchemaVersion"),
        format_instant(event_time, EVENT_TIME_PATTERN, zone).alias("eventDateTime"),
    )


def event_keys(key: Column) -> Column:
    """Business-key array with exactly one element naming the contract identifier."""
    return F.array(F.struct(F.lit("contractIdentifier").alias("keyField"), key.alias("keyValue")))


def assemble_events(
    df: DataFrame,
    profile: Profile = TYPED,
    event_id: Column | None = None,
    event_time: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows with ``eventHeader``, ``keys`` and ``payload`` (plus ``keep`` columns).

    ``df`` carries the contract change fields, ``partyRelations`` and the
    metadata columns, and may carry ``relation_elements``, which is kept.
    """
    payload = F.struct(*CONTRACT_FIELDS, "partyRelations")
    side = [c for c in ("relation_elements",) if c in df.columns]
    return df.select(
        *keep,
        event_header(event_id, event_time, profile.zone).alias("eventHeader"),
        event_keys(F.col("account_id")).alias("keys"),
        payload.alias("payload"),
        *side,
    )


def event_json(profile: Profile = TYPED) -> Column:
    """Compact JSON of the whole event built from its struct; null fields are left out."""
    return F.to_json(F.struct("eventHeader", "keys", "payload"), profile.json_options())


# The header values that differ from run to run; the header is the event's first field.
_RUN_VALUES = r'\A(\{"eventHeader":\{"eventIdentifier":")[^"]*("[^{}]*"eventDateTime":")[^"]*'


def without_run_values(value: Column) -> Column:
    """An event's text with empty event id and event time, so that events of two runs compare equal."""
    return F.regexp_replace(value, _RUN_VALUES, "$1$2")


def encode_messages(events: DataFrame, profile: Profile = TYPED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key (the contract identifier) and value (the event as JSON) per event."""
    return events.select(
        *keep,
        F.col("payload.contractIdentifier.newValue").alias("key"),
        event_json(profile).alias("value"),
    )
