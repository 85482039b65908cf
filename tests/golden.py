"""A small hand-built set of service tables whose report results are worked out by hand.

All names, ids and dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from kinderlens.schemas import ALL_SCHEMAS
from kinderlens.sources.tables import ServiceTables

AS_OF = dt.date(2024, 1, 15)
T0 = dt.datetime(2019, 1, 1)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


def _rows(name: str, partial: list[dict]) -> list[tuple]:
    fields = ALL_SCHEMAS[name].fieldNames()
    return [tuple(r.get(f) for f in fields) for r in partial]


def golden_frames(spark) -> dict:
    data = {
        "countries": [{"id": 1, "alpha2": "KR", "name": "Korea"}, {"id": 2, "alpha2": "JP", "name": "Japan"}],
        "centers": [
            {"id": i, "kind": k, "created": T0, "modified": T0, "name": f"center {i}", "status": "active"}
            for i, k in [(1, "nursery"), (2, "kindergarten"), (3, "nursery"), (4, "academy"), (5, None)]
        ],
        "center_addresses": [
            {"center_id": c, "country_id": k, "state": "S", "city": "C"} for c, k in [(1, 1), (2, 1), (3, 2), (5, 1)]
        ],
        "center_admins": [{"id": a, "user_id": u, "center_id": c} for a, u, c in [(1, 1, 1), (2, 2, 2), (3, 9, 1)]],
        "accounts": [
            {"id": i, "username": f"user{i}", "type": t, "country_id": c, "date_joined": ts(j), "last_login": ts(l)}
            for i, t, c, j, l in [
                (1, "admin", 1, "2020-01-01", "2024-01-10"),
                (2, "admin", 1, "2020-01-01", "2024-01-10"),
                (3, "teacher", 1, "2023-12-01", "2023-12-01"),
                (4, "teacher", 2, "2023-12-05", "2023-11-30 23:59:59"),
                (5, "parent", 1, "2023-12-10", "2024-01-15"),
                (6, "parent", 1, "2020-01-01", "2024-01-01"),
                (7, "parent", 1, "2020-01-01", None),
                (8, "parent", None, "2020-01-01", "2024-01-10"),
                (9, "admin", 1, "2020-01-01", None),
            ]
        ],
        "teachers": [{"id": i, "user_id": u} for i, u in [(101, 1), (103, 3), (104, 4)]],
        "employments": [
            {"id": i, "teacher_id": t, "center_id": c, "date_approved": ts(a), "is_approved": ok, "date_left": ts(left)}
            for i, t, c, a, ok, left in [
                (10, 101, 2, "2020-01-02", True, None),
                (11, 103, 1, "2023-12-02", False, "2023-12-20"),
                (12, 103, 2, "2023-12-21", True, None),
                (13, 104, 3, "2023-12-06", False, "2023-12-21"),
            ]
        ],
        "parents": [{"id": i, "user_id": u} for i, u in [(205, 5), (206, 6), (208, 8)]],
        "children": [
            {"id": i, "parent_id": p, "gender": "F", "date_birth": dt.date(2020, 1, 1)}
            for i, p in [(51, 205), (52, 205), (61, 206), (81, 208)]
        ],
        "enrollments": [
            {"id": i, "child_id": k, "center_id": c, "date_approved": ts(a), "is_approved": ok, "date_left": ts(left)}
            for i, k, c, a, ok, left in [
                (20, 51, 1, "2023-12-11", False, "2024-01-02"),
                (21, 52, 2, "2023-12-11", True, None),
                (22, 61, 5, None, False, None),
                (23, 81, 1, "2020-01-02", True, None),
            ]
        ],
        "push_devices": [
            {"id": i, "push_type": p, "os": o}
            for i, p, o in [(1, "apns", "17"), (2, "apns", "17"), (3, "gcm", "13"), (4, "fcm", "13"), (5, None, "13"), (6, "apns", None)]
        ],
        "activity_log": [
            {"log_date": dt.date.fromisoformat(d), "event_time": ts(d + " 09:00:00"), "center": c, "menu": m, "action": a}
            for d, c, m, a in [
                ("2024-01-15", 1, "report", "create"),
                ("2024-01-15", 1, "album", "create"),
                ("2024-01-15", 3, "album", "create"),
                ("2024-01-15", 2, "notice", "read"),
                ("2024-01-15", 2, "profile", "create"),
                ("2024-01-14", 2, "report", "create"),
                ("2024-01-15", 99, "notice", "create"),
                ("2024-01-15", None, "report", "create"),
            ]
        ],
    }
    return {name: spark.createDataFrame(_rows(name, rows), ALL_SCHEMAS[name]) for name, rows in data.items()}


def golden_tables(spark) -> ServiceTables:
    return ServiceTables(spark, None, golden_frames(spark))
