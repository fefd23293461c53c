"""Generate small tables dense in edge cases: nulls, duplicates, ties and boundary timestamps.

All data is synthetic, including the deliberately corrupted files.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import NOW, write_tables

GROUP_NUMBERS = [f"{number:010d}" for number in range(1, 41)]
EDGE_CASE_GROUP_NUMBERS = [
    None,
    "",
    "7",
    " 0000000008",
    "0000000009 ",
    "0000000099",
    "n/a",
    "0000000001,0000000002",
]
SYSTEMS = ["GEN", "GEN", "GEN", "WYN", "WYN", "ARC", "gen", "", None]
NAMES = [
    "KEL'S A/B (TV)",
    "KELS AB",
    "ÅSTRÖM & SØN <b>ﬁrst</b> №1",
    "((ab)cd) \\ (USA)",
    "",
    " -dash- ",
    '年次\U0001d400 "quoted"',
    "line\nbreak\ttab\x1f\xa0",
    "￮",
]
LINES = [("DN", "Dental")] * 6 + [
    ("DN", "DENTAL "),
    ("dn", "Dental"),
    ("TA", "Travel & <Aid>"),
    ("TA", "Travel & <Aid>"),
    ("", ""),
    ("DN", None),
    (None, "Dental"),
]
BENEFITS = [
    "Cleaning",
    "Cleaning",
    "X-ray",
    "Crown",
    "Other",
    "other",
    "Other ",
    "",
    "\U0001f9b7 'tooth'",
    "￮",
    None,
]
YEARS = [
    2021,
    2022,
    2023,
    2023,
    2024,
    2024,
    2025,
    2025,
    2019,
    0,
    9999,
    -(2**31),
    2**31 - 1,
    None,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0", "0.01", "-0.01", "100", "-100", "1234.50", "20000", "987654321.09"],
    ),
]
INCURRED_DATES = [
    None,
    date(2024, 7, 1),
    date(2025, 2, 12),
    date(2025, 2, 13),
    date(2027, 1, 1),
]
DATES = [None] * 12 + [
    "2021-1-1",
    "2022-03-01",
    "2024-6-30",
    "2024-02-29",
    "2025-12-31",
    "9999-12-31",
] * 3
BAD_DATES = [
    "",
    "2024",
    "2023-02-29",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01T00:00",
    "24-1-1",
    "٢٠٢٤-01-01",
]
REPORT_TYPES = [None] * 8 + ["B", "E", "U", "b", "e", "u"] * 2 + ["", "E ", "Both"]

_TICK = timedelta(microseconds=1)
_BOUNDARY_TIMESTAMPS = [
    NOW,
    NOW - timedelta(days=183),
    NOW - timedelta(days=366),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2025, 8, 8),
    datetime(2023, 5, 5, 5, 5, 5, 500000),
    # This local time does not exist in the session time zone (DST gap).
    datetime(2025, 3, 9, 2, 30),
]
EDGE_CASE_TIMESTAMPS = [
    timestamp + offset * _TICK
    for timestamp in _BOUNDARY_TIMESTAMPS
    for offset in (-1, 0, 1)
]


def write_edge_case_tables(folder, seed=7):
    generator = _RandomDataGenerator(seed)
    control_rows = generator.with_repeats(generator.control())
    return write_tables(
        folder,
        group_control=control_rows,
        experience=generator.with_repeats([generator.posting() for _ in range(900)]),
        utilization=generator.with_repeats([generator.use() for _ in range(900)]),
        utilization_log=generator.with_repeats([generator.run() for _ in range(70)]),
        report_requests=[
            generator.request()
            | {
                "set_id": 3 * n - 4,
                "submitted_ts": generator.choice(EDGE_CASE_TIMESTAMPS),
            }
            for n in range(150)
        ],
        batch_uploads=[generator.upload() | {"upload_id": n} for n in range(40)],
        legacy_configs=[
            {"config_id": n, "payload": generator.file(generator.legacy_config())}
            for n in range(60)
        ],
        report_inputs=[
            {"input_id": n, "payload": generator.file(generator.figures())}
            for n in range(40)
        ],
        prior_group_control=generator.with_repeats(
            generator.sample(control_rows, len(control_rows) - 8)
            + generator.control()[::3]
        ),
        large_claims=generator.with_repeats(
            [generator.large_claim() for _ in range(300)]
        ),
    )


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.15):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def number(self):
        return self.mostly(GROUP_NUMBERS, EDGE_CASE_GROUP_NUMBERS)

    def control(self):
        primary_groups = [
            (self.choice(SYSTEMS[:6]), number) for number in GROUP_NUMBERS[:20]
        ]
        members = [
            (primary_group, family_id)
            for family_id, primary_group in enumerate(primary_groups)
        ]
        members += [
            ((self.choice(SYSTEMS), self.number()), self.randrange(22))
            for _ in range(35)
        ]
        rows = []
        for group_key, family_id in members:
            edge_case_primaries = [
                group_key,
                group_key,
                self.choice(primary_groups),
                (None, "1"),
                ("GEN", "gone"),
            ]
            primary_group = self.mostly(
                [primary_groups[family_id % 20]], edge_case_primaries, 0.3
            )
            grpuid = self.mostly([family_id - 2], [None, 2**62], 0.08)
            columns = (
                "grpsystem",
                "grpnum",
                "grpuid",
                "prmsystem",
                "prmgrpnum",
                "prmgrpname",
            )
            rows.append(
                dict(
                    zip(
                        columns,
                        (
                            *group_key,
                            grpuid,
                            *primary_group,
                            self.mostly(NAMES, [None], 0.08),
                        ),
                    )
                )
            )
        return rows

    def fact(self):
        lob, lobdesc = self.choice(LINES)
        return {
            "grpnum": self.number(),
            "lob": lob,
            "lobdesc": lobdesc,
            "loadts": self.choice(EDGE_CASE_TIMESTAMPS),
        }

    def posting(self):
        return self.fact() | {
            "expyr": self.choice(YEARS),
            "earnedprem": self.choice(AMOUNTS),
            "incclaims": self.choice(AMOUNTS),
            "incurreddate": self.choice(INCURRED_DATES),
            "inforcecerts": self.choice([None, 0, 3, -2, 2**31 - 1]),
        }

    def large_claim(self):
        claim = {"claim_id": self.choice([None, 1, 2]), "amount": self.choice(AMOUNTS)}
        return self.fact() | claim | {"incurreddate": self.choice(INCURRED_DATES)}

    def use(self):
        count = self.choice([None, 0, -3, 1, 1, 1, 2, 4, 5])
        return self.fact() | {
            "benefitdescription": self.choice(BENEFITS),
            "utilization": count,
        }

    def run(self):
        group_list = self.choice([",", ", ", " ,\t"]).join(
            self.choices(GROUP_NUMBERS, k=3)
        )
        return {
            "grplist": self.mostly(
                GROUP_NUMBERS[:8],
                [group_list, group_list, *EDGE_CASE_GROUP_NUMBERS[:3]],
                0.3,
            ),
            "runts": self.mostly(EDGE_CASE_TIMESTAMPS, [None, datetime(2031, 1, 1)]),
            "username": self.choice([None, "", "ann", "Ann", "Émile"]),
        }

    def request(self):
        group_numbers = [
            self.number() for _ in range(self.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 9]))
        ]
        return {
            "grpnums": self.mostly([group_numbers], [None], 0.04),
            "fromdate": self.mostly(DATES, BAD_DATES, 0.05),
            "thrudate": self.mostly(DATES, BAD_DATES, 0.05),
            "title": self.mostly([None], NAMES, 0.5),
            "run_separate": self.choice([None, False, True, True]),
            "report_type": self.choice(REPORT_TYPES),
        }

    def json_request(self, group_numbers_key):
        keys = (
            group_numbers_key,
            "fromdate",
            "thrudate",
            "title",
            "runSeparate",
            "reportType",
        )
        wrong_type_values = [
            17,
            1.5,
            True,
            "true",
            GROUP_NUMBERS[0],
            {"a": 1},
            [3, 2.5, None, [], GROUP_NUMBERS[1]],
        ]
        fields = {
            self.mostly([key], [key.upper()], 0.04): self.mostly(
                [value], wrong_type_values, 0.08
            )
            for key, value in zip(keys, self.request().values())
        }
        return self.mostly(
            [fields], [None, 5, "text", [fields], json.dumps(fields)], 0.1
        )

    def file(self, content):
        text = json.dumps(
            content, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            [text], ["", text[:-1], text + "}", text + text, f"[{text}]", "null"]
        )

    def upload(self):
        batch = [self.json_request("grpnums") for _ in range(self.randrange(6))]
        return {
            "file_name": self.mostly(
                ["a.json", "B.JSON"], ["a.json.bak", "json", "a.json\n"]
            ),
            "uploaded_ts": self.choice(EDGE_CASE_TIMESTAMPS),
            "payload": self.file(
                self.mostly(
                    [{"batchdata": batch}], [{"BatchData": batch}, {"batchdata": "[1]"}]
                )
            ),
        }

    def legacy_config(self):
        requests = [self.json_request("grpnum") for _ in range(self.randrange(4))]
        top_level_fields = {
            "grpnum": self.number(),
            "fromdate": "2021-1-1",
            "thrudate": self.choice(DATES),
            "runSeparate": True,
        }
        config = {
            "config": self.choice(
                [None, requests, requests, self.json_request("grpnum")]
            )
        }
        return self.choice(
            [top_level_fields, config, config, top_level_fields | config]
        )

    def figures(self):
        def make_columnar_section(rows, column_names):
            columns = {
                name.upper(): [row[name] for row in rows] for name in column_names
            }
            first_column = column_names[0].upper()
            return self.mostly(
                [columns],
                [
                    None,
                    None,
                    [],
                    columns | {first_column: None},
                    columns | {first_column: ["x"] * 20},
                ],
            )

        amounts = [None, 0, 100, -100, 0.01, 1234.5, 1.005, "12", 1e30]
        experience_rows = [
            self.posting()
            | {"earnedprem": self.choice(amounts), "incclaims": self.choice(amounts)}
            for _ in range(self.randrange(9))
        ]
        utilization_rows = [
            self.use() | self.mostly([{}], [{"utilization": 2.5}, {"lob": 7}])
            for _ in range(self.randrange(15))
        ]
        return {
            "title": self.choice([None, *NAMES]),
            "fromdate": "<spring>",
            "data": {
                "experience": make_columnar_section(
                    experience_rows,
                    ["lob", "lobdesc", "expyr", "earnedprem", "incclaims"],
                ),
                "utilization": make_columnar_section(
                    utilization_rows,
                    ["lob", "lobdesc", "benefitdescription", "utilization"],
                ),
            },
            "groupData": make_columnar_section(
                self.control()[:2] * 2,
                ["grpuid", "prmsystem", "prmgrpnum", "prmgrpname"],
            ),
        }
