"""A small source dataset that covers many edge cases.

All rows are synthetic, including the card numbers and the malformed files and JSON.
"""

import json
from datetime import date, datetime, timedelta

from tests.rows import NOON, as_text, day, event, line, option
from tillhouse.sources.control import STAGES
from tillhouse.sources.schemas import ORDER_ITEMS, SOURCE_TABLES, TABLES

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# These sort differently by code point than by UTF-16 code unit.
FULL_WIDTH = "\N{FULLWIDTH LATIN SMALL LETTER A}"
EMOJI = "\N{HOT PEPPER}"

# This local time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 999_999)

EDGE_CASE_TIMESTAMPS = (
    "2024-03-10 02:30:00",
    "2024-12-31T23:59:59.999999-00:30",
    "2024-01-01T00:00:00.1+18:00",
    "2024-01-01T00:00:00+18:01",
    "2024-01-01T00:00:00+05:60",
    "2023-02-29T10:00:00Z",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00:60",
    "2024-01-01T10:00",
    "2024-1-1T10:00:00",
    "2024-01-01T10:00:00.1234567Z",
    "2024-01-01t10:00:00z",
    "1582-10-10T10:00:00Z",
    " 2024-06-28T10:00:00Z ",
    "\t2024-06-28T10:00:00Z\n",
    "",
    None,
)
EDGE_CASE_NUMBERS = (
    "-0",
    "007",
    " 3 ",
    "\t3",
    "+3",
    "3.",
    ".5",
    "2.5",
    "2.505",
    "1e2",
    "$4.50",
    "-1",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "999999999",
    "9999999999",
    "99999999999",
    "",
    None,
)
EDGE_CASE_BOOLEANS = ("true", " False ", "1", "0", "yes", "T", "\tTRUE", "", None)
EDGE_CASE_DATES = (
    "29-02-2024",
    "29-02-2023",
    "1-1-2024",
    "2024-01-01",
    " 02-01-2024\t",
    "",
    None,
)


def tables():
    """Return the rows of every source table, keyed by table name."""
    return {
        "order_items": _lines(),
        "order_item_options": _options(),
        "date_dim": _days(),
        "bronze_order_items": _snapshots(),
        "extract_order_items": _text_lines(),
        "extract_order_item_options": _text_options(),
        "extract_date_dim": _text_days(),
        "extract_files": _files(),
        "job_events": _events(),
        "control_documents": _documents(),
    }


def _lines():
    string_columns = [name for name, dtype in ORDER_ITEMS.items() if dtype == "string"]
    boundary_days = (0, 29, 30, 31, 45, 46, 60, 89, 90, 91, 179, 180, 364, 365)
    names = ("Bo", "bo", "o'hara\\", 'a,"b"\nc', FULL_WIDTH, EMOJI, "\t", "card-1")
    return [
        line("plain"),
        line(
            " padded ",
            order_id=" order-padded",
            currency=" usd ",
            app_name="DevelopMent kiosk",
        ),
        line(
            "free",
            "0.00",
            user_id="gratis",
            restaurant_id="a-location-with-a-very-long-name",
        ),
        line(
            "huge",
            "9999999999.99",
            item_quantity=2_000_000_000,
            restaurant_id=EMOJI * 18,
        ),
        line(
            "latest-is-a-guest", days_ago=-1, user_id=None, printed_card_number="card-9"
        ),
        line(
            "skipped-hour",
            creation_time_utc=DST_GAP_TIME,
            restaurant_id='North, "old"\r\nside',
        ),
        line(
            "new-year",
            creation_time_utc=datetime(2021, 1, 3, 23, 59, 59),
            is_loyalty=True,
        ),
        line("next-week", creation_time_utc=datetime(2021, 1, 4)),
        line("refund", "-0.01"),
        line("nothing", item_quantity=0),
        *[line("replayed")] * 2,
        line("reused"),
        line("reused ", "-1.00", order_id="another"),
        *[line(f"blank-{name}", **{name: "  "}) for name in string_columns],
        *[line(None, order_id="order-plain")] * 2,
        *[
            line(f"edge-{age}", "3.33", age - 1, user_id=f"idle-{age}")
            for age in boundary_days
        ],
        *[
            line(f"visit-{age}", f"{age}.05", age - 1, user_id="regular")
            for age in boundary_days
        ],
        *[
            line(f"tie-{i}", user_id=name, item_category=name)
            for i, name in enumerate(names)
        ],
        *[
            line(f"party-{i}", order_id="party", item_category=f"course {i % 2}")
            for i in range(3)
        ],
        *[
            line(
                f"link-{i}-{card}",
                user_id=f"holder-{i}",
                printed_card_number=f"card-{card}",
            )
            for i in range(5)
            for card in (i, i + 1)
        ],
    ]


def _options():
    return [
        *[option("plain")] * 3,
        option("plain", option_name=" Egg "),
        option("plain", option_name="egg", option_quantity=2),
        option("plain", order_id="order-free"),
        option("plain", order_id="unknown"),
        option("unknown", order_id="order-plain"),
        option("padded", "0.00"),
        *[option("padded", "-2.50")] * 2,
        option("free", "-1.00", option_quantity=0),
        option("huge", "9999999999.99", option_quantity=2_000_000_000),
        option("party-1", order_id="party"),
        option("replayed"),
        option("refund"),
        *[option("plain", **{name: " "}) for name in list(option("plain"))[:4]] * 2,
    ]


def _days():
    invalid_overrides = (
        {"year": 1999},
        {"month": 1},
        {"week": 1},
        {"day_of_week": " "},
        {"day_of_week": "Mon"},
        {"is_holiday": True, "holiday_name": " "},
        {"holiday_name": "Stray"},
        {"is_weekend": True},
    )
    return [
        day(day_of_week=" FRIDAY ", is_holiday=True, holiday_name=" Founders' Day "),
        day(DST_GAP_TIME.date()),
        day(date(2024, 12, 30)),
        *[
            day(NOON.date() - timedelta(age), **fields)
            for age, fields in enumerate(invalid_overrides, 1)
        ],
    ]


def _snapshots():
    conflicting_header = {
        "app_name": "Kiosk",
        "restaurant_id": "south",
        "creation_time_utc": DST_GAP_TIME,
        "user_id": "bo",
        "is_loyalty": True,
        "currency": "EUR",
    }
    unchanged = [
        line("steady"),
        line("steady-too", order_id="order-steady", currency="usd"),
    ]
    snapshots = {
        date(2024, 6, 28): [
            *unchanged,
            line("repriced", days_ago=40),
            line("back", days_ago=3),
        ],
        date(2024, 7, 1): [line("refund", "-1.00")],
        date(2024, 8, 1): [
            *unchanged,
            line("repriced", "12.00", 40),
            line("gone", user_id="cy"),
        ],
        date(2025, 1, 1): [
            *unchanged,
            line("repriced", "12.00", 40, user_id=None),
            line("back", days_ago=3),
            line("doubled", user_id="di"),
            line("moved", user_id="eve"),
        ],
        date(2025, 2, 1): [
            *unchanged,
            line("late", days_ago=200),
            *[line("doubled", user_id="di")] * 2,
            line("moved", order_id="order-steady", **conflicting_header),
            line("half-guest", order_id="order-late", days_ago=200, user_id=" "),
        ],
    }
    lineage = {"_run_id": "earlier", "_ingested_at_utc": "2025-02-01T00:00:00+00:00"}
    return [
        {"load_date": key, **row, **lineage}
        for key, rows in snapshots.items()
        for row in rows
    ]


def _text_lines():
    def make_rows_with_values(column, values):
        return [
            as_text(line(f"{column}-{i}"), **{column: v}) for i, v in enumerate(values)
        ]

    def make_rows_with_prices(item, quantity, *prices):
        return [
            as_text(
                line(
                    f"{item}-{quantity}-{i}",
                    price,
                    item_name=item,
                    item_quantity=quantity,
                )
            )
            for i, price in enumerate(prices)
        ]

    return [
        *map(as_text, _lines()),
        dict.fromkeys(ORDER_ITEMS),
        as_text(line("plain\t", item_name=NO_BREAK_SPACE, item_category="é" * 100)),
        as_text(line("c", order_id="ab")),
        as_text(line("bc", order_id="a")),
        *make_rows_with_values("creation_time_utc", EDGE_CASE_TIMESTAMPS),
        *make_rows_with_values("item_price", EDGE_CASE_NUMBERS),
        *make_rows_with_values("item_quantity", EDGE_CASE_NUMBERS),
        *make_rows_with_values("is_loyalty", EDGE_CASE_BOOLEANS),
        *make_rows_with_prices("tea", 1, *["1.10"] * 20),
        *make_rows_with_prices("tea", 2, *["2.42"] * 5),
        *make_rows_with_prices("tea", 3, *["2.97"] * 5),
        *make_rows_with_prices("tea", 4, *["4.84", "4.85"] * 3),
        *make_rows_with_prices("water", 1, "0.00"),
        *make_rows_with_prices("water", 2, "0.00"),
        *make_rows_with_prices("voucher", 1, "-1.00", "-1.01"),
        *make_rows_with_prices("voucher", 2, "-2.00"),
    ]


def _text_options():
    return [
        *map(as_text, _options()),
        *[dict.fromkeys(option("plain"))] * 2,
        as_text(option("plain"), order_id="\torder-plain"),
        *[
            as_text(option("plain"), option_price=v, option_quantity=v)
            for v in EDGE_CASE_NUMBERS
        ],
    ]


def _text_days():
    unused_days = [day(date(2022, 1, 1) + timedelta(i)) for i in range(40)]
    return [
        *map(as_text, _days()),
        as_text(day(DST_GAP_TIME.date())),
        *[dict.fromkeys(day())] * 2,
        *[as_text(day(date(2024, 2, 29)), date_key=text) for text in EDGE_CASE_DATES],
        *[
            as_text(unused_days.pop(), is_weekend=text, is_holiday=text)
            for text in EDGE_CASE_BOOLEANS
        ],
        *[
            as_text(unused_days.pop(), year=text, month=text, week=text)
            for text in EDGE_CASE_NUMBERS
        ],
    ]


def _files():
    header = "CREATION_TIME_UTC,IS_LOYALTY,item_name"
    time = "2024-06-28T12:00:00Z"
    date_header = "date_key,is_weekend,is_holiday"
    order_csvs = [
        "",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\n\r\n",
        header,
        f"\N{ZERO WIDTH NO-BREAK SPACE}\n{header}\r\n\r\n{time},true, x \r\n{time},FALSE\r\n",
        f'{header}\n{time},TRUE,"a,""b"""\n"{time}",TRUE,""\n{time},TRUE\n{time},TRUE,\n',
        f"{header}\n{time},TRUE,a\n{time},TRUE,a{NO_BREAK_SPACE}\n{time},TRUE,a\n{time},TRUE, ",
        f"{header}\n{time},TRUE,lone\rreturn\\\n{time},TRUE,#\x00\r",
        f"{header}\n{time},TRUE,{'long ' * 5000}",
        f'{header}\n{time},TRUE,"{"long"", " * 5000}"',
        f'{header}\n{time},TRUE,"open\nquote"',
        f'{header}\n{time},TRUE,5" sub',
        f'{header}\n{time},TRUE,"a" ',
        f"{header}\n{time},TRUE,a,",
        f"{header}\n \n",
        f"{header}, Item_Name\t\n{time},TRUE",
        f"{header},,\n",
        f'Note,"is_loyalty",,{NO_BREAK_SPACE}creation_time_utc\nx,TRUE,y,{time}',
        f"creation_time_utc\n{time}",
        "is_loyalty\nmaybe",
        *[
            f"{header}\n{time},TRUE\n{(text or '').rstrip('\n')},TRUE"
            for text in EDGE_CASE_TIMESTAMPS
        ],
        *[f"{header}\n{time},{text or ''}" for text in EDGE_CASE_BOOLEANS],
    ]
    files = [
        *[("order_items", None, content) for content in order_csvs],
        ("order_items", 1, f"{header}\n{time},TRUE"),
        ("order_items", 2, f"{header}\nnever,TRUE"),
        *[
            ("date_dim", 1, f"{date_header},year\n{text or ''},true,FALSE, 24")
            for text in EDGE_CASE_DATES
        ],
        ("date_dim", 1, f"{date_header}\n01-01-2024,TRUE,1"),
        ("order_item_options", 2, "order_id,option_price\n007,free\n007,free"),
        ("Order_Items", 1, f"{header}\nnever,maybe"),
        ("menu", 0, "dish"),
        ("menu", 2, 'dish\n""\n""'),
    ]
    columns = TABLES["extract_files"]
    file_names = [f'file "{i}",.csv' for i in range(1, len(files))] + [""]
    return [dict(zip(columns, (name, *file))) for name, file in zip(file_names, files)]


def _events():
    crawler_detail = {
        "crawler_name": "orders-gold-crawler",
        "state": "Failed",
        "message": "left out",
    }
    long_message_event = event("long", "TIMEOUT", 800)
    long_message_event["detail"]["message"] = f'"{EMOJI}"\n' * 2000
    return [
        *[event("first", "FAILED")] * 2,
        event("same-instant", "SUCCEEDED"),
        event("second", "STOPPED", 1),
        *[event("recovery", "SUCCEEDED", 5.00999)] * 2,
        event("later", "SUCCEEDED", 9),
        event("elsewhere", "SUCCEEDED", 2, region="south-1"),
        event("spring", "FAILED", event_time=DST_GAP_TIME),
        long_message_event,
        event("running", "RUNNING"),
        event("wrong-case", "Failed"),
        event("foreign", "FAILED", event_source="aws.batch"),
        event("unwatched", "FAILED", job_name="nightly-export"),
        event("unnamed", "FAILED", job_name=None),
        event("bare", "FAILED", detail=None),
        event(
            "crawl",
            None,
            detail=crawler_detail,
            detail_type="Glue Crawler State Change",
        ),
        event("crawl-as-job", None, detail=crawler_detail),
    ]


def _documents():
    counts = {"input_count": 5, "accepted_count": 4, "quarantined_count": 1}
    table_counts = [
        {"source_table": f"dbo.{name}", "row_count": 5} for name in SOURCE_TABLES
    ]
    stage_payloads = {
        "bronze": {"tables": table_counts},
        "gold": {
            "silver_input_counts": dict.fromkeys(SOURCE_TABLES, 4),
            "output_counts": {"fact_order_line": 4},
            "reconciliation": {"lines": True},
        },
    }

    def make_body(stage, **overrides):
        common = {"status": "SUCCEEDED", "run_id": "r"}
        return json.dumps(common | stage_payloads.get(stage, counts) | overrides)

    silver_stage = "silver_order_items"
    scenarios = [
        {},
        {"gold": None},
        {"gold": make_body("gold")[:-1]},
        {"gold": make_body("gold") + "{}"},
        {"gold": f"[{make_body('gold')}]"},
        {"gold": make_body("gold").replace('"', "'")},
        {"gold": ""},
        {"gold": "null"},
        {"gold": " {} \n"},
        {"gold": make_body("gold", status="succeeded", run_id=7)},
        {"gold": make_body("gold", reconciliation={"lines": True, "revenue": False})},
        {
            "gold": make_body(
                "gold", reconciliation={"lines": "false", "revenue": None, "orders": 0}
            )
        },
        {"gold": make_body("gold", reconciliation={})},
        {
            "gold": make_body(
                "gold", reconciliation=[False], output_counts={"fact_order_line": 3}
            )
        },
        {
            "bronze": make_body(
                "bronze", tables=[{**table_counts[0], "row_count": 6}, *table_counts]
            )
        },
        {
            "bronze": make_body(
                "bronze", tables=[{**table_counts[0], "row_count": 6}, table_counts[1]]
            )
        },
        {"bronze": make_body("bronze", tables="none")},
        {
            "bronze": json.dumps(
                {"tables": [1, [], None, *table_counts], "status": "SUCCEEDED"}
            )
        },
        {
            "gold": json.dumps(
                {"output_counts": [{}], "reconciliation": [], "status": "SUCCEEDED"}
            )
        },
        {silver_stage: make_body(silver_stage, reconciliation_passed=False)},
        {
            silver_stage: make_body(
                silver_stage, reconciliation_passed="false", quarantined_count=2
            )
        },
        {silver_stage: make_body(silver_stage, accepted_count="many")},
    ]
    documents = [
        (i, stage, minutes, key, text)
        for i, scenario in enumerate(scenarios)
        for stage in (*STAGES, "Gold")
        for minutes, key, text in [
            (-1, "z", make_body(stage)),
            (0, "a", make_body(stage, status="FAILED")),
            (0, "b", scenario.get(stage, make_body(stage))),
        ]
        if scenario.get(stage, "") is not None
    ]
    return [
        {
            "object_key": f"{i}/{stage}/{key}",
            "deployment": f"site-{i % 2}",
            "stage": stage,
            "load_date": NOON.date() + timedelta(i // 2),
            "modified_at": NOON + timedelta(minutes=minutes),
            "body": text,
        }
        for i, stage, minutes, key, text in documents
    ]
