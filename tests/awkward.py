"""Randomized synthetic test data with a high proportion of edge cases.

Values are drawn from small pools to produce frequent ties, duplicates, conflicts and dangling references.
Most timestamps fall in or near a New York daylight saving time transition. Documents and headers are
deliberately corrupted.
"""

import json
import random
from datetime import date, datetime, timedelta

from filingtime.functions.attempts import MISSING_TAG
from filingtime.functions.labels import FALLBACK_LABELS, SUPPORTED_LABELS
from tests.building import FETCHED_AT, LIVE_URL, NEW_YORK, live_row, utc

_EDGE_CASE_INSTANTS = [
    utc(text)
    for text in (
        "2025-03-09T06:30",
        "2025-03-09T07:30",
        "2025-03-09T08:30",
        "2025-03-30T02:30",
        "2025-11-02T05:30",
        "2025-11-02T06:30",
        "2025-07-02T01:30:00.250",
        "2025-07-01T13:30",
        "2024-01-01T05:00",
        "2024-01-01T04:59:59.999999",
        "2023-12-05T03:00:00.5",
        "1999-06-01T04:00",
    )
]
_INVALID_TIMESTAMPS = [
    "",
    " ",
    "n/a",
    "2025-02-30T12:00:00Z",
    "2025-07-01",
    "2025-07-01T24:00:00Z",
    "2025-07-01T12:00Z",
]
_ERRORS = ["HTTPError: 503", "HTTPError: 404", MISSING_TAG, MISSING_TAG + " here", ""]
_CIKS = range(1, 41)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all standard tables, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.truth = {
            f"{index % 7:010d}-25-{index:06d}": self.pick(*_EDGE_CASE_INSTANTS)
            for index in range(900)
        }
        self.truth |= {
            accession: _EDGE_CASE_INSTANTS[0]
            for accession in (" 0000000001-25-000001", "000000000125000001", "é", "")
        }
        self.home = {accession: self.pick(*_CIKS) for accession in self.truth}

    def tables(self) -> dict[str, list[dict]]:
        prior_rows = self.some(1200, self.released_row)
        sample_rows = [
            row | {"sample_row": index, "predicted": row["acceptance_datetime"]}
            for index, row in enumerate(prior_rows[::3])
        ]
        file_names = [self.block(cik, part) for cik in _CIKS for part in range(3)] + [
            "notes.txt",
            "old/CIK0000000001.json",
        ]
        return {
            "archive_members": [
                {"member_name": name, "body": self.body(name)}
                for name in file_names
                if self.chance(0.9)
            ],
            "raw_filings": self.some(1500, self.raw_row),
            "trusted_snapshot": self.some(900, self.raw_row),
            "prior_release": prior_rows,
            "live_observations": [row for _ in range(300) for row in self.version()],
            "live_responses": [
                self.live_response(response_id, self.pick(*file_names))
                for response_id in range(400)
            ],
            "block_attempts": self.some(
                120, lambda: self.block_attempt(self.pick(*file_names))
            ),
            "header_observations": [
                row for _ in range(250) for row in self.header_attempts()
            ],
            "header_queue": self.some(700, self.queue_row),
            "header_responses": [
                self.header_response(response_id) for response_id in range(1500)
            ],
            "frozen_sample": sample_rows,
        }

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *alternatives):
        return default if self.chance(0.85) else self.pick(*alternatives)

    def some(self, count: int, row_factory) -> list:
        rows = [row_factory() for _ in range(count)]
        return rows + rows[:: max(count // 20, 3)]

    def accession(self) -> str | None:
        return self.pick(*self.truth) if self.chance(0.98) else None

    def moment(self) -> datetime:
        return FETCHED_AT + timedelta(minutes=self.pick(0, 4, 5, 600))

    def day(self) -> date | None:
        return self.pick(
            None,
            date(1999, 6, 1),
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2025, 7, 1),
        )

    def block(self, cik: int, part: int) -> str:
        return (
            f"CIK{cik:010d}-submissions-{part:03d}.json"
            if part
            else f"CIK{cik:010d}.json"
        )

    def clock(self, accession: str | None, zone: str | None = None) -> datetime:
        instant = self.truth.get(accession, _EDGE_CASE_INSTANTS[0])
        zoned_time = (
            instant
            if (zone or self.pick("utc", "eastern")) == "utc"
            else instant.astimezone(NEW_YORK)
        )
        shifted_times = [
            instant + timedelta(minutes=minutes)
            for minutes in (-300, -300, -240, -60, -7, 1440, -1740)
        ]
        return self.mostly(zoned_time, *shifted_times).replace(tzinfo=None)

    def text(self, accession: str | None, zone: str | None = None) -> str | None:
        if self.chance(0.04):
            return self.pick(None, *_INVALID_TIMESTAMPS)
        iso_timestamp = self.clock(accession, zone).isoformat(
            self.pick("T", " "), self.pick("auto", "microseconds")
        )
        return iso_timestamp + self.pick("Z", "", "-05:00")

    def raw_row(self) -> dict:
        accession = self.accession()
        cik = self.home.get(accession, 1)
        cik = self.mostly(cik, cik, min(cik + 1, 40) if cik % 8 else cik)
        return {
            "cik": None if cik == 40 or self.chance(0.03) else cik,
            "accession_number": accession,
            "filing_date": self.day(),
            "acceptance_datetime": self.text(accession),
            "form": self.mostly(
                "8-K", None, "EFFECT", "CORRESP", "corresp", "UPLOAD", " 8-K"
            ),
            "item_codes": self.pick(
                None, "", "2.02", "9.01, 2.02 ", "12.02", "2.021", "2x02"
            ),
            "size_bytes": self.mostly(10, None, 2**40),
            "source_file": self.block(cik, self.pick(0, 0, 1, 2)),
        }

    def released_row(self) -> dict:
        row = self.raw_row()
        instant = self.truth.get(row["accession_number"], _EDGE_CASE_INSTANTS[0])
        label = self.pick(
            *SUPPORTED_LABELS, *FALLBACK_LABELS * 3, "raw_missing", "legacy_block_rule"
        )
        zone = "unresolved" if label in FALLBACK_LABELS else self.pick("utc", "eastern")
        shifted_times = (instant + timedelta(hours=4), instant - timedelta(hours=5))
        return row | {
            "acceptance_datetime": self.mostly(instant, None, *shifted_times),
            "timestamp_provenance": label,
            "timestamp_reference_id": self.mostly(
                row["accession_number"], None, "another", ""
            ),
            "timestamp_interpretation": self.mostly(
                zone, "anomalous", "unresolved", "utc"
            ),
        }

    def version(self) -> list[dict]:
        zone = self.mostly(self.pick("utc", "eastern"), None)
        request = {
            "source_url": LIVE_URL + self.block(self.pick(*_CIKS), self.pick(0, 1, 2))
        }
        request["retrieved_at"] = self.mostly(self.moment(), None)
        cik = int(request["source_url"][len(LIVE_URL) + 3 :][:10])
        cik_accessions = [
            accession for accession, filer_cik in self.home.items() if filer_cik == cik
        ]
        accessions = [
            self.mostly(self.pick(*cik_accessions), self.accession())
            for _ in range(self.pick(1, 2, 3, 5))
        ]
        return [
            live_row(accession, self.text(accession, zone), **request)
            for accession in accessions
        ]

    def header_attempts(self) -> list[dict]:
        accession = self.pick(*self.truth)
        attempt_count = self.pick(1, 1, 2, 6)
        zone = "eastern" if attempt_count < 6 else None
        return [
            {
                "accession_number": accession,
                "acceptance_datetime": self.mostly(self.clock(accession, zone), None),
                "retrieved_at": self.moment(),
                "elapsed_ms": self.mostly(
                    self.random.uniform(1, 900), None, float("nan")
                ),
                "http_status": self.pick(None, 200, 503),
                "error": None if self.chance(0.7) else self.pick(*_ERRORS),
                "origin": self.pick(
                    None,
                    "network",
                    "existing_cache",
                    "audit_fetch",
                    "audit_retry",
                    "auditor",
                ),
            }
            for _ in range(attempt_count)
        ]

    def queue_row(self) -> dict:
        return {"cik": self.pick(None, *_CIKS), "accession_number": self.accession()}

    def header_response(self, response_id: int) -> dict:
        accession = self.pick(*self.truth)
        tag = "<ACCEPTANCE-DATETIME>"
        digits = self.clock(accession, "eastern").strftime("%Y%m%d%H%M%S")
        malformed_headers = [
            "",
            tag.lower() + digits,
            f"{tag} \t\r\n\x0b\x0c{digits}99",
            f"{tag}\xa0{digits}",
            f"{tag}{digits[:13]} {tag}{digits}",
            f"{tag}20251301000000{tag}{digits}",
            f"{tag}20250101235960",
            f"{tag}00000101000000",
        ]
        text = (
            f"\xe9\x00{tag}{digits}\n"
            if self.chance(0.6)
            else self.pick(*malformed_headers)
        )
        return {
            "response_id": response_id,
            "accession_number": accession,
            "retrieved_at": self.moment(),
            "http_status": self.pick(None, 200, 429, 503),
            "elapsed_ms": self.mostly(self.random.uniform(1, 900), None),
            "body": self.mostly(text.encode("latin-1"), None),
            "error": None if self.chance(0.7) else self.pick(*_ERRORS),
        }

    def block_attempt(self, block_name: str) -> dict:
        return {
            "block_name": block_name,
            "retrieved_at": self.moment(),
            "error": self.pick(None, *_ERRORS),
        }

    def live_response(self, response_id: int, file_name: str) -> dict:
        outcome = (
            {"body": self.body(file_name)}
            if self.chance(0.95)
            else self.pick({}, {"error": ""}, {"error": "timeout"})
        )
        return {
            "response_id": response_id,
            "source_url": LIVE_URL + file_name,
            "retrieved_at": self.moment(),
        } | outcome

    def body(self, file_name: str) -> str:
        cik = int(file_name[3:13]) if file_name.startswith("CIK") else 1
        is_primary = file_name == self.block(cik, 0)
        document = (
            self.primary(cik) if is_primary != self.chance(0.05) else self.arrays(cik)
        )
        text = json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.pick(None, 1)
        )
        return (
            text
            if self.chance(0.92)
            else self.pick(
                "", "[]", "null", text[:-1], text + "{}", f"[{text}]", "<html>"
            )
        )

    def arrays(self, cik: int) -> dict:
        accessions = [
            accession
            for accession, filer_cik in self.home.items()
            if cik - 1 <= filer_cik <= cik
        ]
        accessions = self.random.choices(
            [None, *accessions], k=self.pick(0, 20, 60, 150)
        )
        value_pools = {
            "filingDate": (
                "2025-07-01",
                "2025-07-01T23:00:00Z",
                "2025-02-30",
                "2025-7-1",
                "2025",
                "",
                None,
                20250701,
            ),
            "form": ("8-K", "", None, 4, True, 'é"\\', ["a", {"b": None}]),
            "size": (12, "+12", "-0", " 12", "1,200", 1.5, 2**63 - 1, 2**63, "", None),
            "isXBRL": (0, 1, 2, True, "YES", "n", " t", "on", None),
            "Form": ("another key",),
        }
        arrays = {
            "accessionNumber": accessions,
            "acceptanceDateTime": [self.text(accession) for accession in accessions],
        }
        for key, pool in value_pools.items():
            if self.chance(0.7):
                arrays[key] = self.random.choices(
                    pool, k=self.mostly(len(accessions), 0, 3, 160)
                )
        if self.chance(0.12):
            arrays[self.pick("acceptanceDateTime", "act")] = self.pick(
                [], [], None, "[]", {}, ""
            )
        return arrays

    def primary(self, cik: int) -> dict:
        def make_array_field(*options):
            return self.mostly(
                self.random.choices(options, k=self.pick(0, 2, 4)),
                None,
                "[1]",
                {"name": "x"},
            )

        def make_former_name() -> dict:
            date_range = [
                day and f"{day}T00:00:00.000Z" for day in (self.day(), self.day())
            ]
            return {
                "name": self.pick("Alt", "alt", "Älter", None),
                "from": date_range[0],
                "to": date_range[1],
            }

        history_files = [self.block(cik, part) for part in (1, 1, 2, 2)]
        unexpected_files = [
            self.block(cik, 0),
            self.block(cik, 9),
            self.block(2, 1),
            self.block(3, 0),
            "notes.txt",
            "CIK/x.json",
        ]
        refs = [
            {"name": name, "filingCount": self.pick(20, "60", "many", None)}
            for name in history_files * 3 + unexpected_files
        ]
        address = {
            "city": "Zürich",
            "zipCode": self.pick("00123", 123),
            "isForeignLocation": self.pick(1, "f", "x"),
        }
        document = {
            "cik": self.mostly(cik, f"{cik:010d}", None, "x", 2),
            "name": self.pick("Neu", " Neu", "", None),
            "sic": self.pick("0110", 2**31, "", None),
            "insiderTransactionForOwnerExists": self.pick(0, 1, "unknown"),
            self.pick("category", "a.b", "flags", "Name"): self.pick(
                "x", {"k": [1, "é"]}, None
            ),
            "tickers": make_array_field("AA", "AA", None, 7),
            "exchanges": make_array_field("North", "South", None),
            "addresses": self.mostly(
                {"mailing": address, "business": self.pick(None, 3, {"floor": 2})},
                None,
                [],
                {},
            ),
            "formerNames": make_array_field(
                make_former_name(),
                make_former_name(),
                make_former_name(),
                None,
                "text",
                {"reason": "merger"},
            ),
            "filings": {
                "recent": self.arrays(cik),
                "files": make_array_field(*refs, None, 5, {"name": None}),
            },
        }
        if self.chance(0.12):
            document["filings"] = self.pick(
                None,
                [],
                {"files": []},
                {"recent": None},
                {"recent": [1]},
                {"recent": {}},
            )
        if self.chance(0.04):
            del document["cik"]
        return document
