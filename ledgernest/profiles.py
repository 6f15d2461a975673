"""Output profiles of the event job.

A profile fixes how ids, postal codes, address dates and timestamps appear in
the events.  ``TYPED`` is the historical wire format; :func:`text_profile`
keeps identifiers as text, which preserves leading zeros of postal codes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Timestamp pattern of payload values and of the header's event time.
PAYLOAD_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"


@dataclass(frozen=True)
class Profile:
    """How the event job types and prints its values.

    ``zone`` is the zone or fixed offset in which timestamps are printed; it
    never depends on the session time zone.
    """

    name: str
    ids_as_text: bool
    postal_code_as_text: bool
    address_start_as_date: bool
    zone: str
    active_only: bool

    @property
    def feed_profile(self) -> str:
        return "text" if self.ids_as_text else "typed"

    def json_options(self) -> dict[str, str]:
        return {
            "timestampFormat": PAYLOAD_TIMESTAMP_PATTERN,
            "dateFormat": "yyyy-MM-dd",
            "timeZone": self.zone,
        }


TYPED = Profile(
    name="typed", ids_as_text=False, postal_code_as_text=False,
    address_start_as_date=False, zone="UTC", active_only=False,
)


def text_profile(offset: str = "+05:30", active_only: bool = True) -> Profile:
    """Text profile printing timestamps at ``offset`` (like ``+05:30`` or ``Z``)."""
    zone = "UTC" if offset in ("Z", "z") else offset
    return Profile(
        name="text", ids_as_text=True, postal_code_as_text=True,
        address_start_as_date=True, zone=zone, active_only=active_only,
    )
