"""Small synthetic retail dataset with edge-case rows, used as test data."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offermill.schemas import FEEDS

GUEST_CUSTOMER_ID = 9_999_999_999

_MONEY_TYPE = pa.decimal128(10, 0)
_TIMESTAMP_TYPE = pa.timestamp("us")
_MAP_ENTRIES_TYPE = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))


def _offer_types(money_type: pa.DataType) -> dict[str, pa.DataType]:
    return {
        "customer": pa.int64(),
        "last_purchase": pa.string(),
        "previous_spend": money_type,
        "mens": pa.int32(),
        "womens": pa.int32(),
        "customer_location": pa.string(),
        "newbie": pa.int32(),
        "channel": pa.string(),
        "campaign": pa.int32(),
    }


_RAW_OFFER_TYPES = _offer_types(pa.float64())
_RAW_OUTCOME_TYPES = {"conversion": pa.int32(), "spend": pa.float64()}
TABLE_SCHEMAS = {
    "web_offers": _RAW_OFFER_TYPES | {"dm_campaign": pa.int32()},
    "app_offers": _RAW_OFFER_TYPES | {"dm_campaign": pa.string()},
    "offer_results": {"customer_id": pa.int64()} | _RAW_OUTCOME_TYPES,
    "late_results": {"correction_id": pa.int64(), "customer_id": pa.int64()}
    | _RAW_OUTCOME_TYPES
    | {"reported_at": _TIMESTAMP_TYPE, "delivery": pa.int32()},
    "campaign_history": _offer_types(_MONEY_TYPE)
    | {"conversion": pa.int32(), "spend": _MONEY_TYPE},
    "offer_stream": _RAW_OFFER_TYPES | _RAW_OUTCOME_TYPES | {"delivery": pa.int32()},
    "feed_lines": {
        "file_name": pa.string(),
        "feed": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "scored_offers": {
        "model_name": pa.string(),
        "customer": pa.int64(),
        "campaign": pa.int32(),
        "score": pa.float64(),
        "conversion": pa.int32(),
    },
    "experiment_runs": {
        "run_id": pa.int64(),
        "experiment": pa.string(),
        "status": pa.string(),
        "started_at": _TIMESTAMP_TYPE,
        "ended_at": _TIMESTAMP_TYPE,
        "tags": _MAP_ENTRIES_TYPE,
        "params": _MAP_ENTRIES_TYPE,
    },
    "run_metrics": {
        "run_id": pa.int64(),
        "metric_name": pa.string(),
        "metric_value": pa.float64(),
        "step": pa.int64(),
        "logged_at": _TIMESTAMP_TYPE,
    },
}

_LONG_NOTE = "past the old mill, then left " * 90
_EDGE_CASE_LOCATIONS = [
    *(
        None,
        "",
        " ",
        "Suburbs ",
        "suburbs",
        " Rural",
        "URBAN",
        "Urban ",
        "Urbn",
        "__unknown",
    ),
    *("Périurbain", "Périurbain", "\U0001f3e0", "Ｕ", "a=b", "it's", "back\\slash"),
    *(
        'Urban "core"',
        "Rural, remote",
        "two\nlines",
        "tab\there",
        "#1",
        _LONG_NOTE,
        _LONG_NOTE + "x",
    ),
]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.49999999999999994,
        10.49,
        10.5,
        -10.5,
    ),
    *(9_999_999_999.49, 9_999_999_999.5, -9_999_999_999.5, 1e300),
]
# Deliberately malformed CSV fields.
_EDGE_CASE_NUMERIC_FIELDS = [
    *(
        "",
        '""',
        "n/a",
        "$41.20",
        "15%",
        "1.0",
        " 1",
        "1 ",
        "+5",
        "-0",
        "007",
        '"12"',
        '"1,5"',
    ),
    *("٣", "2147483648", "9223372036854775808", "1e2", "2.5E-1", "-10.50", "NaN", "1d"),
    "9999999999.5",
]
_EDGE_CASE_TEXT_FIELDS = [
    *(
        "",
        '""',
        " ",
        " Rural ",
        '"Rural, remote"',
        r'"Urban \"core\""',
        r"back\slash",
        "#1",
    ),
    *(r'"two\\slashes"', "null", "郊外", f'"{_LONG_NOTE}"'),
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `folder` as Parquet; those omitted from `tables` are written empty."""
    for name, column_types in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(column_types, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write every table with its schema and no rows."""
    return write_tables(folder, {})


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write tables with nulls, duplicates, ties, a skewed customer key and malformed values."""
    generator = _ShopDataGenerator(seed)
    offers = [generator.offer() for _ in range(300)]
    return write_tables(
        folder,
        {
            "web_offers": [
                (*generator.choice(offers), generator.pick([None], [1, -2]))
                for _ in range(400)
            ],
            "app_offers": [
                (
                    *generator.choice(offers),
                    generator.pick([None], ["1", "01", "A", ""]),
                )
                for _ in range(250)
            ],
            "offer_results": [
                (generator.customer(0.02), *generator.outcome()) for _ in range(150)
            ],
            "late_results": generator.choices(
                [generator.correction(n) for n in range(80)], k=120
            ),
            "campaign_history": generator.history(),
            "offer_stream": [
                (
                    *generator.choice(offers),
                    *generator.outcome(),
                    generator.choice([-1, 2, 10]),
                )
                for _ in range(700)
            ],
            "feed_lines": generator.feed_lines(),
            "scored_offers": generator.scores(),
            "experiment_runs": [generator.run(run_id) for run_id in range(60)],
            "run_metrics": generator.choices(
                [generator.metric() for _ in range(250)], k=300
            ),
        },
    )


class _ShopDataGenerator(random.Random):
    def pick(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def customer(self, guest_rate: float = 1 / 3) -> int | None:
        return self.pick(
            [*range(1, 90), None, None, -4, 2**62], [GUEST_CUSTOMER_ID], guest_rate
        )

    def flag(self) -> int | None:
        return self.pick([0, 1], [None, 9], 0.04)

    def moment(self) -> datetime:
        return datetime(2025, 3, 30, 1) + timedelta(hours=self.randrange(3))

    def offer(self) -> tuple:
        return (
            self.customer(),
            self.pick(["1/2/2024", "never"], [None, "", "2024-01-02"]),
            self.pick(
                [0.0, self.randrange(40000) / 100, self.randrange(400) + 0.5],
                _EDGE_CASE_AMOUNTS,
            ),
            self.flag(),
            self.flag(),
            self.pick(["Urban", "Suburban", "Suburbs", "Rural"], _EDGE_CASE_LOCATIONS),
            self.flag(),
            self.pick(["Web", "App"], [None, "web", "E-mail", "Email", "Email "]),
            self.pick([5, 10, 15, 20], [None, 0, -5, 100], 0.05),
        )

    def outcome(self, conversion_rate: float = 0.3) -> tuple:
        conversion = self.pick(
            [int(self.random() < conversion_rate)], [None, None, 2, -1]
        )
        spend = self.randrange(30000) / 100 if conversion == 1 else 0.0
        return conversion, self.pick([spend], _EDGE_CASE_AMOUNTS)

    def correction(self, correction_id: int) -> tuple:
        return (
            correction_id,
            self.customer(),
            *self.outcome(),
            self.moment(),
            self.randrange(1, 4),
        )

    def history(self) -> list[tuple]:
        def truncate_to_decimal(amount: float | None) -> Decimal | None:
            return (
                Decimal(int(amount))
                if amount is not None and abs(amount) < 1e10
                else None
            )

        rows = []
        for _ in range(3000):
            (
                customer,
                last_purchase,
                amount,
                mens,
                womens,
                location,
                newbie,
                channel,
                campaign,
            ) = self.offer()
            is_rural_low_discount = location == "Rural" and campaign in (5, 10)
            conversion, spend = self.outcome(
                0.1 + 0.5 * (newbie == 1) + 0.3 * is_rural_low_discount
            )
            profile = (
                truncate_to_decimal(amount),
                mens,
                womens,
                location,
                newbie,
                channel,
                campaign,
            )
            rows.append(
                (
                    customer,
                    last_purchase,
                    *profile,
                    conversion,
                    truncate_to_decimal(spend),
                )
            )
        unlabelled_row = (
            1,
            "never",
            Decimal(3),
            0,
            0,
            "Urban",
            0,
            "Web",
            60,
            None,
            None,
        )
        return [*rows, *rows[:50], unlabelled_row, (None,) * 11, (None,) * 11]

    def line(self, feed: str) -> str:
        fields = [
            (
                self.pick(["Urban", "Suburbs", "Suburban"], _EDGE_CASE_TEXT_FIELDS, 0.2)
                if field.dataType.typeName() == "string"
                else self.pick(
                    [str(self.randrange(20))], _EDGE_CASE_NUMERIC_FIELDS, 0.1
                )
            )
            for field in FEEDS[feed].schema
        ]
        full_line = ",".join(fields)
        malformed_lines = [
            "",
            "   ",
            "\t",
            ",",
            ",".join(fields[:2]),
            full_line + ",",
            full_line + ",x,y",
        ]
        return self.pick(
            [full_line], [*malformed_lines, ",".join(FEEDS[feed].schema.names)]
        )

    def feed_lines(self) -> list[tuple]:
        rows = [("notes.txt", "misc", 1, "not a feed")]
        for feed, layout in FEEDS.items():
            header = layout.header or self.line(feed)
            first_lines = {
                "part-0.csv": header,
                "part 1+2 é%~*.csv.gz": header.upper(),
                "Part-blank-first.csv": "",
                "_no-first-line.csv": None,
                "upload-part-0.csv": "id,,x",
                "part-3.csv._COPYING_": 'É,é,"a.`b",ID,id,_c6,',
                "": header,
            }
            for file_name, first_line in first_lines.items():
                rows += [] if first_line is None else [(file_name, feed, 1, first_line)]
                lines = self.choices([self.line(feed) for _ in range(50)], k=60)
                rows += [
                    (file_name, feed, line_no, text)
                    for line_no, text in enumerate(lines, start=2)
                ]
            valid_line = ",".join(
                ["3000000000", "1", "2.5", *["7"] * (len(layout.schema) - 3)]
            )
            lines_by_number = {1: header, 2: valid_line, 5_000_000: valid_line}
            rows += [
                ("007", feed, line_no, text)
                for line_no, text in lines_by_number.items()
            ]
            control_char_lines = [
                header,
                '1,a\rb,"c\rd"',
                valid_line + "\r",
                "\r",
                "\0,\t",
            ]
            rows += [
                ("part-returns", feed, line_no, text)
                for line_no, text in enumerate(control_char_lines, 1)
            ]
            rows.append(("part-one-line.csv", feed, 1, header))
        self.shuffle(rows)
        return rows

    def scores(self) -> list[tuple]:
        score_samplers = {
            "smooth": self.random,
            "Smooth": lambda: 0.5 + self.random() * 1e-7,
            "coarse": lambda: self.randrange(11) / 10,
            "flat": lambda: 0.25,
        }
        rows = [("no-buyers", 1, 5, self.random(), 0) for _ in range(5)]
        rows += [("only-buyers", 1, 5, 0.75, 1), ("never-valid", 1, 5, -1.0, 1)]
        for model_name, sample_score in score_samplers.items():
            for _ in range(300):
                score = sample_score()
                conversion, _ = self.outcome(score)
                edge_case_scores = [None, math.nan, -1.0, 1.5, 0.0, -0.0, 1.0, 0.5]
                rows.append(
                    (
                        model_name,
                        self.customer(),
                        5,
                        self.pick([score], edge_case_scores),
                        conversion,
                    )
                )
        return rows

    def entries(self, keys: list[str], values: list[str | None]) -> list | None:
        map_entries = [
            {
                "key": self.pick(keys, [None, keys[0].upper()]),
                "value": self.choice(values),
            }
            for _ in range(5)
        ]
        return self.pick([map_entries], [None, [], [None, *map_entries]], 0.3)

    def run(self, run_id: int) -> tuple:
        parameter_values = [
            "5",
            "5",
            "10",
            "010",
            "auto",
            "30.0",
            "-1",
            "5\n",
            "1234567890",
            None,
        ]
        return (
            run_id,
            self.choice(["/shared/offers", "/shared/Offers", "/teams/growth"]),
            self.pick(["FINISHED"], ["FAILED", "RUNNING", "finished"], 0.3),
            self.moment(),
            self.choice([None, self.moment()]),
            self.entries(["domain", "predict"], ["marketing", "", None, _LONG_NOTE]),
            self.entries(["numTrees", "maxDepth", "maxBins"], parameter_values),
        )

    def metric(self) -> tuple:
        name = self.pick(["auc"], ["AUC", "accuracy"], 0.3)
        value = self.pick([0.6, 0.61, 0.62], [math.nan])
        return self.randrange(5, 70), name, value, self.randrange(2), self.moment()
