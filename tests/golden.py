"""A small hand-made set of source tables with known answers.

All names, texts and amounts are made up for the tests.
"""

from __future__ import annotations

import tempfile

from sentinelle.sources.schemas import RAW_SCHEMAS


def _user(uid, username, province, access):
    return (uid, username.capitalize(), "Test", f"{username}@example.test", username, None, None, "fr", "actif",
            "555-0100", f"{uid} rue Test", "Ville", province, "H0H 0H0", access)


TABLES = {
    "user_accounts": [
        _user(1, "ana", "Québec", "admin"), _user(2, "bob", "Quebec", "Membre"),
        _user(3, "cyd", "Ontario", "membre"), _user(4, "dee", "Alberta", "guest"),
    ],
    "request_log": [
        (1, "ana", "Accès aux membres", "01-03-2024 09:00:00"),
        (2, "bob", "accès accès factures", "01-03-2024 09:00:00"),
        (3, "cyd", "à l y", "02-03-2024 23:59:59"),
        (4, "ghost", "factures", "03-03-2024 00:00:00"),
    ],
    "error_log": [
        (1, "app.py", "failure one", "01-03-2024 09:00:00", "ana", "3"),
        (2, "app.py", "failure two", "01-03-2024 09:00:00", "system", "18"),
        (3, "gone.py", "failure three", "02-03-2024 23:59:59", "ana", "7"),
        (4, "app.py", "failure four", "03-03-2024 00:00:00", "bob", "n/a"),
    ],
    "activity_log": [
        (1, "ana", "login", "01/03/2024 09:00:00", "192.0.2.1"),
        (2, "bob", "pay", "02/03/2024 12:00:00", "192.0.2.2"),
        (3, "ana", "logout", "02/03/2024 12:00:01", "192.0.2.1"),
    ],
    "invoices": [
        (2, "F1", "AD", "02/03/2024 12:00:00", "100.00", "bob"),
        (1, "F2", "AD", "04/03/2024 08:00:00", "50.00", "ana"),
        (1, "F3", "AH", "04/03/2024 08:00:00", "12,50", "ana"),
        (9, "F4", "ZZ", "04/03/2024 08:00:00", "10.00", "ghost"),
    ],
    "expenses": [
        (1, "D1", "Services", "desk", None, None, "30", "Vendor", "card", "R1", None, None, "01/03/2024"),
        (1, "D2", "Services", "desk", None, None, "x", "Vendor", "card", "R2", None, None, "01/03/2024"),
        (2, "D3", "Divers", "pens", None, None, "5", "Vendor", "card", "R3", None, None, "2/3/2024"),
        (3, "D4", "Loyer", "rent", None, None, "15", "Vendor", "card", "R4", None, None, "3/3/2024"),
    ],
    "source_files": [("app.py", "\n".join(f"code line {i}" for i in range(1, 21)) + "\n")],
    "incoming_requests": [
        (11, "ana", "factures membres", "05-03-2024 10:00:00"),
        (12, "ghost", "mots inconnus", "05-03-2024 11:00:00"),
        (13, "bob", "accès", "31-02-2024 11:00:00"),
    ],
}


def write_golden(spark) -> str:
    root = tempfile.mkdtemp(prefix="sentinelle-golden-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
