"""A random source dataset that uses low-cardinality values to force collisions.

It contains conflicting order headers, duplicate ids and tied ranks. All data is synthetic.
"""

import random
from datetime import date
from decimal import Decimal

from tests import awkward_source
from tests.rows import event, line, option


def tables(seed: int = 0, size: int = 400):
    """Return the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    edge_case_tables = awkward_source.tables()

    def random_id(prefix, cardinality):
        name = f"{prefix}{rng.randrange(cardinality)}"
        return rng.choices([name, f" {name} ", name.upper(), " "], [30, 4, 2, 1])[0]

    def random_line(id_count):
        return line(
            random_id("line", id_count),
            rng.choice(["0.00", "0.01", "2.50", "2.50", "7.25", "7.25", "-1.00"]),
            rng.choice([0, 1, 3, 7, 45, 46, 89, 90, 110, 180, 365, 700]),
            order_id=random_id("order", size // 2),
            app_name=random_id("app", 2),
            restaurant_id=random_id("place", 20),
            user_id=random_id("user", size // 5),
            printed_card_number=rng.choice([None, None, random_id("card", size // 3)]),
            is_loyalty=rng.random() < 0.4,
            currency=rng.choice(["USD", "usd", "EUR"]),
            item_category=random_id("course", 2),
            item_quantity=rng.choice([0, *[1, 2, 3] * 5]),
        )

    def random_option():
        parent_line, other_line = rng.choices(lines[: size // 3], k=2)
        return option(
            parent_line["lineitem_id"],
            Decimal(rng.randint(-1, 2)) / 2,
            order_id=rng.choice([parent_line, parent_line, parent_line, other_line])[
                "order_id"
            ],
            option_name=random_id("extra", 1),
        )

    def random_event(index):
        state = rng.choice(["SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "RUNNING"])
        return event(
            str(index), state, 200 * rng.randrange(20), account=random_id("account", 2)
        )

    def resample_columns(table):
        rows = edge_case_tables[table]
        resampled = [
            {name: rng.choice(rows)[name] for name in rows[0]} for _ in range(size // 2)
        ]
        return resampled + rng.choices(rows, k=20)

    lines = [random_line(4 * size) for _ in range(size)]
    snapshot_pool = [random_line(size // 2) for _ in range(size // 2)]
    return edge_case_tables | {
        "order_items": lines,
        "order_item_options": [random_option() for _ in range(size)],
        "bronze_order_items": [
            {**row, "load_date": date(2025, month, 1)}
            for month in range(1, 5)
            for row in rng.sample(snapshot_pool, size // 3)
        ],
        "job_events": rng.choices([random_event(i) for i in range(size // 2)], k=size),
        "extract_order_items": resample_columns("extract_order_items"),
        "extract_order_item_options": resample_columns("extract_order_item_options"),
        "extract_date_dim": resample_columns("extract_date_dim"),
    }
