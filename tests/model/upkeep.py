"""Reference implementations that compute expected rows for the maintenance jobs."""

import re

from tests.model.wire_format import field

LOG_ID_COLUMNS = {
    "source_messages": "record_id",
    "sent_messages": "send_id",
    "sink_messages": "sink_id",
}


def erase_closed_accounts(tables):
    records = [
        (log, r, field(r.payload, "user_id"), getattr(r, "record_key", None))
        for log in LOG_ID_COLUMNS
        for r in getattr(tables, log)
    ]
    closed_ids = {
        account for *_, user, key in records for account in (user, key) if account
    }
    closed_ids -= {profile.user_id for profile in tables.user_profiles}
    for log, r, user, key in records:
        tokens = re.findall("[A-Za-z0-9_-]+", r.payload or "") if user is None else []
        reasons = {
            "field": user in closed_ids,
            "key": key in closed_ids,
            "mention": closed_ids & set(tokens),
        }
        if any(reasons.values()):
            yield log, getattr(r, LOG_ID_COLUMNS[log]), r.topic, next(
                filter(reasons.get, reasons)
            )
