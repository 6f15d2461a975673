"""Headered CSV feeds read with declared and inferred schemas, and the event job over them."""

from __future__ import annotations

import collections
import datetime as dt

from ledgernest.plans import events
from ledgernest.schemas import accounts_schema
from ledgernest.sources.feeds import load_csv
from tests import brute

# made-up CSV feed files: an offset timestamp, a ragged row, an unparseable time, quoted commas
ACCOUNTS_CSV = """load_date,active_ind,account_id,source_sys,account_start_date,legal_title_1,legal_title_2,tax_id_type,tax_id,branch_code,country
2024-01-02,1,7000000001,AAA,2020-03-01T02:00:00.000+05:30,Alder Ltd,Birch Trust,T1,X001,BR01,Canada
2024-01-02,0,7000000002,AAA,2020-07-01T12:00:00.000Z,"Cedar, Co",,T1,X002,BR01,Mexico
2024-01-02,1,7000000003,BBB,not-a-time,,Elm Fund,T2,,,Canada
2024-01-01,1,7000000004,BBB
"""
PARTIES_CSV = """load_date,account_id,party_id,relation_type,relation_start_date
2024-01-02,7000000001,9000000002,F-J,2020-04-01T00:00:00.000Z
2024-01-02,7000000001,9000000001,F-N,2020-03-01T00:00:00.000Z
2024-01-02,7000000003,9000000003,F-N,2020-09-01T00:00:00.000Z
"""
ADDRESSES_CSV = """load_date,party_id,address_line_1,address_line_2,city,postal_code,country_of_address,address_start_date
2024-01-02,9000000001,1 First St,"Unit 2, Rear",Northtown,00123,Mexico,2019-01-15
2024-01-02,9000000003,4 New Rd,,Southtown,A1B 2C3,Canada,2022-06-01
"""


def write(folder, name, text):
    import os

    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part-1.csv", "w", encoding="utf-8") as handle:
        handle.write(text)
    return f"{folder}/{name}/*.csv"


def test_declared_schema_binds_by_position(spark, tmp_path):
    path = write(str(tmp_path), "accounts", ACCOUNTS_CSV)
    rows = {r.account_id: r for r in load_csv(spark, path, accounts_schema()).collect()}
    assert rows[7000000002].legal_title_1 == "Cedar, Co" and rows[7000000002].legal_title_2 is None
    assert rows[7000000003].account_start_date is None and rows[7000000003].legal_title_2 == "Elm Fund"
    assert rows[7000000004].country is None and rows[7000000004].source_sys == "BBB"
    start = rows[7000000001].account_start_date.astimezone(dt.timezone.utc)
    assert start == dt.datetime(2020, 2, 29, 20, 30, tzinfo=dt.timezone.utc)


def test_inferred_schema(spark, tmp_path):
    path = write(str(tmp_path), "parties", PARTIES_CSV)
    types = dict(load_csv(spark, path).dtypes)
    assert types["account_id"] == "bigint" and types["party_id"] == "bigint"
    assert types["relation_type"] == "string" and types["load_date"] == "date"


def test_event_job_over_csv(spark, tmp_path, scratch):
    folder = str(tmp_path)
    written = events.account_events_from_csv(
        spark, write(folder, "a", ACCOUNTS_CSV), write(folder, "p", PARTIES_CSV), write(folder, "d", ADDRESSES_CSV),
        scratch, load_date="2024-01-02", active_only=True,
    )
    rows = {r.key: r.value for r in written.collect()}
    assert set(rows) == {7000000001, 7000000003}
    first = brute.mask(rows[7000000001])
    assert '"addressPostalCode":123' in first and '"addressStartDate":"2019-01-15T00:00:00.000Z"' in first
    assert '"newValue":"2020-02-29T20:30:00.000Z"' in first
    third = rows[7000000003]
    assert "addressPostalCode" not in third and '"contactStartDateTime":{"operation":"INSERT"}' in third
    assert collections.Counter(len(brute.mask(v)) > 0 for v in rows.values())[True] == 2


def test_header_names_are_ignored(spark, tmp_path):
    # made-up file whose header uses other column names than the declared schema
    renamed = ACCOUNTS_CSV.replace("load_date,active_ind,account_id", "day,flag,acct_no", 1)
    rows = load_csv(spark, write(str(tmp_path), "renamed", renamed), accounts_schema()).collect()
    assert {r.account_id for r in rows} == {7000000001, 7000000002, 7000000003, 7000000004}


def test_glob_without_files_is_an_error(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_csv(spark, f"{tmp_path}/nothing/*.csv", accounts_schema()).count()


def test_text_tables_conform_without_failing(spark):
    from pyspark.sql import functions as F

    from ledgernest.sources.feeds import conform_feed

    # made-up text rows with ids that are not numbers
    rows = [("2024-01-02", "7", "x7", "F-N", "2020-01-01T00:00:00Z"), ("bad", "8", "9", None, None)]
    df = spark.createDataFrame(rows, "load_date string, account_id string, party_id string, "
                                     "relation_type string, relation_start_date string")
    got = conform_feed(df, "parties").orderBy(F.col("account_id")).collect()
    assert [(r.account_id, r.party_id) for r in got] == [(7, None), (8, 9)]
    assert got[1].load_date is None and got[0].load_date.isoformat() == "2024-01-02"


def test_compressed_json_lines_read_back(spark, scratch):
    from ledgernest.sinks.messages import read_json_lines, write_json_lines

    # made-up messages
    df = spark.createDataFrame([(1, '{"a":"é"}'), (None, "{}")], "key bigint, value string")
    write_json_lines(df, scratch, compression="gzip")
    assert sorted(map(tuple, read_json_lines(spark, scratch).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
