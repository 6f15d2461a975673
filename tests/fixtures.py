"""Small invented feed tables with the awkward cases the event job must handle.

All names, ids and tax numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgernest.schemas import stored_schema

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)
LANDED = ts("2024-01-03T01:00:00Z")

ACCOUNTS = [
    # two titles, start with an offset
    (D2, 1, 7000000001, "AAA", ts("2020-03-01T02:00:00.000+05:30"), "Alder Ltd", "Birch Trust", "T1", "X001", "BR01", "Canada", LANDED),
    # inactive, shares a party with the first account
    (D2, 0, 7000000002, "AAA", ts("2020-07-01T12:00:00Z"), "Cedar Co", None, "T1", "X002", "BR01", "Mexico", LANDED),
    # only title 2, no start, no branch
    (D2, 1, 7000000003, "BBB", None, None, "Elm Fund", "T2", None, None, "Canada", LANDED),
    # no titles, no tax fields, no parties, earlier load
    (D1, 1, 7000000004, "BBB", ts("2021-01-01T00:00:00Z"), None, None, None, None, "BR02", "Mexico", LANDED),
    # repeated row of the first account
    (D2, 1, 7000000001, "AAA", ts("2020-03-01T02:00:00.000+05:30"), "Alder Ltd", "Birch Trust", "T1", "X001", "BR01", "Canada", LANDED),
    # null account id
    (D2, 1, None, "CCC", ts("2019-05-05T05:05:05.123456Z"), "Nobody", None, "T3", "X009", "BR03", "Peru", LANDED),
    # blank and single-space titles, non-ASCII text, null active flag
    (D1, None, 7000000005, "ddd ", ts("2018-01-01T00:00:00Z"), " ", "", "T1", "X005", "br05", "Côte d’Ivoire", LANDED),
]

PARTIES = [
    (D2, 7000000001, 9000000002, "F-J", ts("2020-04-01T00:00:00Z"), LANDED),
    (D2, 7000000001, 9000000001, "F-N", ts("2020-03-01T00:00:00Z"), LANDED),
    (D2, 7000000002, 9000000001, "F-N", ts("2020-07-01T00:00:00Z"), LANDED),
    (D2, 7000000003, 9000000003, "F-N", ts("2020-09-01T00:00:00Z"), LANDED),
    (D2, 7000000099, 9000000001, "F-N", ts("2020-10-01T00:00:00Z"), LANDED),  # unknown account
    (D2, None, 9000000001, "F-N", ts("2020-10-01T00:00:00Z"), LANDED),  # null account
    (D2, 7000000005, None, "f-s ", None, LANDED),  # null party
    (D1, 7000000005, 9000000005, None, ts("2017-12-31T23:59:59.999Z"), LANDED),
    (D1, 7000000005, 9000000005, None, ts("2017-12-31T23:59:59.999Z"), LANDED),  # exact repeat
]

ADDRESSES = [
    (D2, 9000000001, "1 First St", "Unit 2, Rear", "Northtown", "00123", "Mexico", dt.date(2019, 1, 15), LANDED),
    (D1, 9000000003, "3 Old Rd", None, "Southtown", "45678", "Canada", dt.date(2018, 6, 1), LANDED),
    (D2, 9000000003, "4 New Rd", None, "Southtown", "A1B 2C3", "Canada", dt.date(2022, 6, 1), LANDED),
    (D2, 9000000099, "9 Lost Ln", None, "Westtown", "99999", "Canada", dt.date(2020, 1, 1), LANDED),  # no relation
    (D2, None, "0 Null Rd", None, "Nowhere", "1", "Canada", None, LANDED),  # null party
    (D1, 9000000005, "Straße 5", None, "Köln", " 0501", "Germany", None, LANDED),  # padded code
    (D1, 9000000005, None, None, None, None, None, None, LANDED),  # all address fields null
]


def write_tables(spark, folder: str) -> str:
    """Write the invented feeds as ``<folder>/<feed>.parquet`` and return the folder."""
    for feed, rows in (("accounts", ACCOUNTS), ("parties", PARTIES), ("party_address", ADDRESSES)):
        spark.createDataFrame(rows, stored_schema(feed)).coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return folder
