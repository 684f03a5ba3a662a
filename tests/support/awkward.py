"""Generate small random tables with duplicate keys, hot keys, ties, nulls and malformed text.

All names, records and corrupted strings are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.tables import write_tables

ABSENT = object()

NAMES = (
    *(
        "Acme",
        " Acme ",
        "ACME",
        "Acme\t",
        "Acme\xa0",
        "Acmé",
        "ACMÉ",
        "Acm",
        "Amce",
        "Acmee",
    ),
    *(
        "Other",
        "Borealis",
        'Quote "North", Ltd.',
        "back\\slash",
        "星帆",
        "星帆環",
        "a🚀",
        "a🛰",
    ),
    *("x", "y", "Zenith", "Kestrel", "Lumen", "Norte", "～", "[1]", "", "  "),
)
NON_STRINGS = (None, 7, 1.5, True, ["Acme"], {"name": "Acme"})
MALFORMED_LISTS = (
    *(
        None,
        "",
        " ",
        "null",
        '["Acme", "Bor',
        "['Acme']",
        '["Acme"] x',
        '["Acme"],["Zenith"]',
    ),
    *('["Acme"]]', '{"name": "Acme"}', '"Acme"', "7", "{}", " [ ] "),
    *('\n["Acme" ,"x"]\t', '["a\tb"]'),
)
MIXED_TYPE_FLAGS = (
    None,
    ABSENT,
    0,
    1,
    2,
    0.0,
    -0.0,
    0.5,
    "",
    "false",
    "0",
    [],
    [0],
    {},
    {"a": None},
)
MIXED_TYPE_NUMBERS = (
    None,
    ABSENT,
    "7",
    "n/a",
    3.0,
    2.5,
    True,
    [1],
    {"value": 1},
    2**63,
    -4,
)
DATE_STRINGS = (
    *("2020-05-01T10:20:30.000Z", "2019-01-11T00:00:00Z", "2020-12-31T23:30:00-05:00"),
    *("2021-01-01T01:00:00.999999999+05:30", "2020-02-29", "2018-10-07 02:30:00"),
    "1969-12-31T23:59:59.9Z",
    *(
        "1500-03-01",
        "2021-02-29",
        "2020-05",
        "2020",
        "2020-5-1",
        " 2020-05-01",
        "2020-05-01\n",
    ),
    *(
        "2020-05-01T24:00:00Z",
        "2020-05-01T10:20Z",
        "2020-05-01T10:20:60Z",
        "2020-05-01Z",
        "",
        None,
    ),
)
PRECISIONS = (
    "hour",
    "hour",
    "hour",
    "day",
    "DAY",
    "Month",
    " day",
    "quarter",
    "minute",
    None,
)
HALF_DAY_OFFSETS = (0, 1, 2, 59, 60, 61, 400)
UNIX_TIMESTAMPS = (
    None,
    -1,
    1588328430,
    *(1_500_000_000 + offset * 43_200 for offset in HALF_DAY_OFFSETS),
)


def write_edge_case_tables(folder, seed):
    """Write all nine tables and return the folder path."""
    return write_tables(folder, **EdgeCaseGenerator(seed).tables())


class EdgeCaseGenerator:
    """Sample rows and records from small value pools so that key collisions are common."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.launch_ids = [f"L{i}" for i in range(90)]

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, typical_value, *edge_cases):
        return typical_value if self.random.random() < 0.7 else self.pick(*edge_cases)

    def hot(self, hot_key, other_keys):
        return hot_key if self.random.random() < 0.35 else self.pick(*other_keys)

    def some(self, pool):
        return self.random.choices(pool, k=self.pick(0, 1, 1, 2, 2, 4))

    def stored_list(self, pool):
        return self.mostly(json.dumps(self.some(pool)), *MALFORMED_LISTS)

    def stored_flags(self, *names):
        return {name: self.pick(0, 1, 1, 1, None) for name in names}

    def loose_flags(self, *names):
        return {
            name: self.mostly(self.pick(True, False), *MIXED_TYPE_FLAGS)
            for name in names
        }

    def loose_list(self, pool):
        return self.mostly(self.some(pool), None, ABSENT, "[1]", "text", 0, {"a": 1})

    def as_text(self, record):
        def drop_absent(value):
            if isinstance(value, dict):
                return {
                    key: drop_absent(item)
                    for key, item in value.items()
                    if item is not ABSENT
                }
            return (
                [drop_absent(item) for item in value]
                if isinstance(value, list)
                else value
            )

        json_options = self.pick(
            {}, {"separators": (",", ":"), "ensure_ascii": False}, {"indent": 1}
        )
        return json.dumps(
            drop_absent(record), sort_keys=self.pick(True, False), **json_options
        )

    def tables(self):
        payloads = [self.stored_payload() for _ in range(220)]
        return {
            "rockets": [self.stored_rocket(i) for i in range(7)],
            "launches": [
                self.stored_launch(launch_id) for launch_id in self.launch_ids
            ],
            "launch_dates": [
                self.stored_dates(key) for key in [*self.launch_ids[4:], "gone"]
            ],
            "launch_cores": [self.stored_core(3 * i + 1) for i in range(170)],
            "payloads": payloads + payloads[:10] + payloads[:1] * 30,
            "rocket_feed": self.feed(self.rocket, 30),
            "launch_feed": self.feed(self.launch, 150),
            "payload_feed": self.feed(self.payload, 180),
            "feed_responses": self.responses(),
        }

    def stored_rocket(self, index):
        return {
            "id": f"R{index}" if index < 5 else None,
            "name": f"Rocket {index}",
            "cost_per_launch": self.mostly(1_000_000 * (index + 1), None, 0),
            "success_rate_pct": self.pick(50, 75, 100, None),
            "company": self.pick("Acme", "acme", None),
            **self.stored_flags("active"),
        }

    def stored_launch(self, launch_id):
        failure_times = (-3, 2.5, "9", None)
        failures = (
            *(
                {"time": time, "reason": name}
                for time in failure_times
                for name in NAMES[:6]
            ),
            *(
                {"reason": " "},
                {"reason": None, "time": 4},
                {},
                None,
                "text",
                [{"time": 1}],
            ),
        )
        crew = (
            *({"crew": name} for name in ("a", "A", "b", "", None)),
            {"role": "x"},
            "a",
            None,
        )
        return {
            "id": launch_id,
            "flight_number": self.random.randrange(-5, 40),
            "name": f"Name of {launch_id}",
            "year": self.mostly(self.pick(2017, 2018, 2020), None, 0, 2019),
            "month": self.mostly(self.pick(1, 2, 12), None, 0, 13),
            "date_unix": self.pick(*UNIX_TIMESTAMPS),
            "date_key": self.mostly(launch_id, "L5", "nowhere"),
            "launch_window": self.pick(0, 600, -1, None),
            "rocket": self.hot("R0", ["R1", "R2", "R3", "r0", "unknown", None]),
            "details": self.pick("café 🚀", "", None),
            "launchpad": self.hot("P0", ["P1", "P2", "", None, f"pad of {launch_id}"]),
            "upcoming": self.pick(0, 0, 0, 0, 1),
            "failures_json": self.stored_list(failures),
            "crew_json": self.stored_list(crew),
            **{
                f"{name}_json": self.stored_list(
                    ("s1", "s2", "S1", " s1", "", *NON_STRINGS)
                )
                for name in ("ships", "fairings_ships", "capsules")
            },
            **self.stored_flags(
                "tbd", "net", "success", "auto_update", "fairings_reused"
            ),
            **self.stored_flags("fairings_recovery_attempt", "fairings_recovered"),
        }

    def stored_dates(self, launch_id):
        return {
            "launch_id": launch_id,
            "date_utc": self.pick(*DATE_STRINGS),
            "date_local": self.pick(*DATE_STRINGS),
            "date_precision": self.pick(*PRECISIONS),
            "static_fire_date_unix": self.pick(*UNIX_TIMESTAMPS),
        }

    def stored_core(self, row_id):
        return {
            "id": row_id,
            "launch_id": self.hot("L7", self.launch_ids),
            "core_id": self.hot("C0", [None] * 8 + [f"C{i}" for i in range(25)]),
            "flight": self.pick(1, 2, 3, 9, -1, None),
            "landing_type": self.pick("barge", "Barge", "ground", None),
            **self.stored_flags(
                "gridfins", "legs", "reused", "landing_attempt", "landing_success"
            ),
        }

    def stored_payload(self):
        return {
            "id": self.mostly(f"P{self.random.randrange(150)}", None),
            "type": self.pick("Satellite", "Probe", None),
            "launch_id": self.hot("L8", [*self.launch_ids, *[None] * 15]),
            "norad_ids_json": self.stored_list(
                (*range(-1, 12), 2**40, 2**63, "5", 5.5, 6.0, None)
            ),
            "mass_kg": self.pick(100.0, 250.5, 4000.0, 0.0, -5.0, None),
            "mass_lbs": self.pick(220.5, None),
            "orbit": self.pick("LEO", "leo", "GTO", None),
            "apoapsis_km": self.pick(500.0, 36000.0, 0.0, None),
            "periapsis_km": self.pick(300.0, 600.0, -20.0, None),
            "inclination_deg": self.pick(0.0, 53.0, 98.0, None),
            "lifespan_years": self.pick(0.25, 1.0, 2.5, 1e12, 0.0, -1.0, None),
            "dragon_json": self.mostly(
                self.pick("{}", "{ }", '{"capsule": null}'), *MALFORMED_LISTS
            ),
            **{
                f"{name}_json": self.stored_list((*NAMES, *NON_STRINGS))
                for name in ("customers", "manufacturers", "nationalities")
            },
            **self.stored_flags("reused"),
        }

    def rocket(self, spoiled):
        return {
            "id": self.pick("R0", "R1", "R8", "R9", 9, None, ABSENT),
            "name": self.pick(
                f"Rocket {self.random.randrange(4, 12)}", None if spoiled else ""
            ),
            "stages": self.mostly(2, *MIXED_TYPE_NUMBERS),
            "cost_per_launch": self.mostly(2**40, *MIXED_TYPE_NUMBERS),
            "height": self.mostly(
                {"meters": self.mostly(70, *MIXED_TYPE_NUMBERS)}, None, 70, "tall", []
            ),
            "mass": self.pick({"kg": 1e5}, {"lb": 1}, ABSENT),
            "description": self.pick(*NAMES, 12, 1.0),
            "source": {"id": "nested", "name": "nested"},
            **self.loose_flags("active"),
        }

    def launch(self, spoiled):
        cores = [None, "text", {}] + [
            {
                "core": self.hot(
                    "C0", ["C1", "C2", f"C{self.random.randrange(99)}", 7, None]
                ),
                "flight": self.mostly(2, *MIXED_TYPE_NUMBERS),
                "landing_type": self.pick("barge", None, ABSENT),
                **self.loose_flags("gridfins", "legs", "reused", "landing_success"),
            }
            for _ in range(12)
        ]
        fairings = {
            "ships": self.loose_list(NAMES),
            **self.loose_flags("reused", "recovered"),
        }
        launch_id = self.hot("L70", [*(f"L{i}" for i in range(70, 115)), "L8", "", 12])
        record = {
            "id": launch_id,
            "name": self.mostly(
                f"Name of {launch_id}", f"Name of L{self.random.randrange(60, 115)}"
            ),
            "flight_number": self.pick(0, 1, 2),
            "upcoming": self.mostly(False, True, 0, "", "false", []),
            "date_utc": self.pick(*DATE_STRINGS),
            "date_precision": self.pick(*PRECISIONS),
            "date_unix": self.mostly(self.pick(*UNIX_TIMESTAMPS), *MIXED_TYPE_NUMBERS),
            "static_fire_date_unix": self.mostly(
                self.pick(*UNIX_TIMESTAMPS), *MIXED_TYPE_NUMBERS
            ),
            "window": self.mostly(600, *MIXED_TYPE_NUMBERS),
            "rocket": self.pick("R0", "R1", None),
            "details": self.pick("café 🚀", '{"id": "quoted"}', None),
            "fairings": self.mostly(fairings, None, ABSENT, '{"reused": true}', [True]),
            "failures": self.loose_list([{"time": 3.0, "reason": None}, None]),
            "ships": self.loose_list((*NAMES, *NON_STRINGS)),
            "cores": self.loose_list(cores),
            "source": self.pick(
                {"id": "nested", "name": "nested", "auto_update": 0}, ABSENT
            ),
            "odd.key $[0]": self.pick(1, ABSENT),
            **self.loose_flags("tbd", "net", "success", "auto_update"),
        }
        if spoiled:
            record |= self.pick(
                *(
                    {"id": ABSENT},
                    {"name": None},
                    {"flight_number": "7"},
                    {"flight_number": 3.0},
                ),
                *({"upcoming": None, "id": None}, {}, {}),
            )
        return record

    def payload(self, spoiled):
        other_ids = [
            *(f"L{i}" for i in range(55, 125)),
            *(None, ABSENT, "", " ", 12) * 2,
        ]
        return {
            "id": self.mostly(
                f"P{self.random.randrange(120, 180)}", None, ABSENT, "P120"
            ),
            "name": self.pick(*NAMES),
            "launch": self.hot("L70", other_ids),
            "customers": self.loose_list((*NAMES, *NON_STRINGS)),
            "manufacturers": self.loose_list(NAMES),
            "mass_kg": self.mostly(250.5, *MIXED_TYPE_NUMBERS),
            "dragon": self.pick(
                {"capsule": None, "kg": 20.0}, {}, None, ABSENT, "{}", [1]
            ),
            **self.loose_flags("reused"),
        }

    def feed(self, make_record, num_rows):
        """Generate five batches; the second contains incomplete records and malformed JSON."""
        rows, seq = [], 0
        for i in range(num_rows):
            # A few records carry an earlier batch id than their seq suggests.
            batch_id = 1 if i % 25 == 24 else 1 + 5 * i // num_rows
            doc = self.as_text(make_record(spoiled=batch_id == 2))
            if batch_id == 2:
                doc = self.mostly(
                    doc, doc[:-9], f"{doc} x", f"{doc},{doc}", f"[{doc}]", "", "null"
                )
            elif rows and rows[-1]["batch_id"] == batch_id:
                doc = self.mostly(doc, rows[-1]["doc"])
            seq += self.pick(1, 2, 10**10)
            # These timestamps span the start of daylight saving time in the test time zone.
            fetched_at = datetime(2024, 10, 6) + timedelta(
                minutes=30 * self.random.randrange(12)
            )
            rows.append(
                {"seq": seq, "batch_id": batch_id, "fetched_at": fetched_at, "doc": doc}
            )
        self.random.shuffle(rows)
        return rows

    def responses(self):
        """Generate responses for six runs: two valid, then one per rejection reason."""
        rows = []
        factories = {
            "rockets": self.rocket,
            "launches": self.launch,
            "payloads": self.payload,
        }
        for i in range(60):
            name, run_id = self.pick(*factories), self.pick(
                1, 1, 1, 2, 2, 2, 3, 4, 5, 6
            )
            records = [
                factories[name](spoiled=run_id == 3)
                for _ in range(self.pick(0, 1, 3, 12))
            ]
            if name == "payloads":
                records += self.some(('{"id": "quoted"}', "", *NON_STRINGS))
            body = f" {self.as_text(records)}\n"
            if run_id == 4:
                body = self.pick(
                    body[:-9], f"{body}]", "<html></html>", *MALFORMED_LISTS[:13]
                )
            status = {5: self.pick(400, 503), 6: None}.get(run_id, self.pick(200, 399))
            rows.append(
                {
                    "response_id": 10**12 + 7 * i,
                    "run_id": run_id,
                    "feed": name,
                    "url": f"https://feeds.invalid/{name}",
                    "fetched_at": datetime(2024, 1, 1),
                    "http_status": status,
                    "body": body,
                }
            )
        self.random.shuffle(rows)
        return rows
