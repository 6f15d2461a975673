"""A plain-Python statement of the event format, used to check the Spark job.

It builds each expected event with dicts and ``json.dumps`` straight from the
rules of the format, row by row, with no Spark involved.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

UTC = dt.timezone.utc


def drop_nulls(value):
    return _drop_nulls(value)


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def _ts(value: dt.datetime | None, zone: dt.tzinfo) -> str | None:
    if value is None:
        return None
    local = value.astimezone(zone)
    text = local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{local.microsecond // 1000:03d}"
    offset = local.utcoffset()
    if offset == dt.timedelta(0):
        return text + "Z"
    minutes = int(offset.total_seconds() // 60)
    sign = "+" if minutes >= 0 else "-"
    return f"{text}{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"


def _postal(text: str | None) -> int | None:
    if text is not None and re.fullmatch(r"[0-9]{1,9}", text):
        return int(text)
    return None


def change(value):
    return _change(value)


def _change(value):
    return {"operation": "INSERT", "newValue": value}


def element(relation, address, text: bool, zone) -> tuple[tuple, dict]:
    """(sort key, element dict) of one relation paired with one address or None."""
    _, _, party_id, rtype, rstart, _ = relation
    if address is None:
        addr_key = (0,)
        addr = None
    else:
        _, _, l1, l2, city, code, country, start, _ = address
        code_value = code if text else _postal(code)
        if text:
            start_value = start.isoformat() if start is not None else None
        else:
            start_value = _ts(dt.datetime(start.year, start.month, start.day, tzinfo=UTC), zone) if start else None
        fields = (l1, l2, city, code_value, country, start)
        addr_key = (1,) + tuple((v is not None, v if v is not None else 0) for v in fields)
        addr = _change({
            "addressLine1": l1, "addressLine2": l2, "addressCity": city,
            "addressPostalCode": code_value, "addressCountry": country, "addressStartDate": start_value,
        })
    key = (
        (party_id is not None, party_id or 0),
        (rtype is not None, rtype or ""),
        (rstart is not None, rstart or dt.datetime.min.replace(tzinfo=UTC)),
    ) + addr_key
    body = {
        "partyIdentifier": _change(str(party_id) if (text and party_id is not None) else party_id),
        "partyRelationshipType": _change(rtype),
        "partyRelationStartDateTime": _change(_ts(rstart, zone)),
        "partyAddress": addr,
    }
    return key, body


def relations_of(account_id, parties, addresses, text=False, zone=UTC):
    by_account = collections.defaultdict(list)
    for rel in parties:
        by_account[rel[1]].append(rel)
    by_party = collections.defaultdict(list)
    for address in addresses:
        by_party[address[1]].append(address)
    return nested(account_id, by_account, by_party, text, zone)


def nested(account_id, by_account, by_party, text=False, zone=UTC):
    """Sorted relation elements of one account from relations indexed by account and addresses by party."""
    if account_id is None:
        return None
    pairs = []
    for rel in by_account.get(account_id, ()):
        matches = by_party.get(rel[2], ()) if rel[2] is not None else ()
        for address in matches or [None]:
            pairs.append(element(rel, address, text, zone))
    if not pairs:
        return None
    return [body for _, body in sorted(pairs, key=lambda p: p[0])]


def contract(account, text=False, zone=UTC) -> dict:
    """The contract fields of one account row, in payload order."""
    (_, _, account_id, source, start, t1, t2, tax_type, tax_id, branch, country, _) = account
    titles = []
    if t1 is not None:
        titles.append({"contractTitleLineType": "lgl_ttl_ln_1", "contractTitleLine": t1})
    if t2 is not None:
        titles.append({"contractTitleLineType": "lgl_ttl_ln_2", "contractTitleLine": t2})
    ident = str(account_id) if (text and account_id is not None) else account_id
    return {
        "contractIdentifier": _change(ident),
        "sourceSystemIdentifier": _change(source),
        "contactStartDateTime": _change(_ts(start, zone)),
        "taxIdentifier": _change({"taxIdType": tax_type, "taxId": tax_id}),
        "contractTitle": _change(titles),
        "contractBranchCode": _change(branch),
        "contractCountry": _change(country),
    }


def indexed_event(account, by_account, by_party, text=False, zone=UTC) -> dict:
    ident = str(account[2]) if (text and account[2] is not None) else account[2]
    payload = contract(account, text, zone)
    payload["partyRelations"] = nested(account[2], by_account, by_party, text, zone)
    return _drop_nulls({
        "eventHeader": {"eventIdentifier": "ID", "eventType": "Contract", "majorSchemaVersion": 1,
                        "minorSchemaVersion": 0, "eventDateTime": "TIME"},
        "keys": [{"keyField": "contractIdentifier", "keyValue": ident}],
        "payload": payload,
    })


def index(parties, addresses):
    by_account = collections.defaultdict(list)
    for rel in parties:
        by_account[rel[1]].append(rel)
    by_party = collections.defaultdict(list)
    for address in addresses:
        by_party[address[1]].append(address)
    return by_account, by_party


def event(account, parties, addresses, text=False, zone=UTC) -> dict:
    by_account, by_party = index(parties, addresses)
    return indexed_event(account, by_account, by_party, text, zone)


def dumps(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def mask(value_json: str) -> str:
    """Replace the run-dependent header fields with fixed placeholders, byte for byte."""
    value_json = re.sub(r'"eventIdentifier":"[^"]*"', '"eventIdentifier":"ID"', value_json, count=1)
    return re.sub(r'"eventDateTime":"[^"]*"', '"eventDateTime":"TIME"', value_json, count=1)
