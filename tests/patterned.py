"""Small synthetic input tables with known patterns for the models to learn.

Each customer prefers one product category and may churn, sales are higher from October to
December, and slow or phone-channel tickets get low ratings. Some rows are duplicates, invalid
records or outliers.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import write_tables

_AISLES, _PRODUCTS_PER_AISLE = 12, 12
_FIRST_DAY, _DAYS = date(2023, 1, 1), 731
_LINEAGE = ("a.csv", "2025-01-01")


def write_patterned_tables(output_dir: Path, num_customers: int = 900) -> str:
    rng = random.Random(8)
    sales, tickets = [], []
    for customer_id in range(num_customers):
        active_days = rng.choice([_DAYS, rng.randrange(60, _DAYS)])
        purchase_rate = rng.uniform(0.01, 0.04)
        for offset in range(active_days):
            day = _FIRST_DAY + timedelta(offset)
            if rng.random() < purchase_rate * (2 if day.month >= 10 else 1):
                category = (
                    customer_id % _AISLES
                    if rng.random() < 0.9
                    else rng.randrange(_AISLES)
                )
                product = f"Item {category}-{rng.randrange(_PRODUCTS_PER_AISLE)}"
                sales.append((customer_id, day, product, rng.randint(1, 2), "10.00"))
        for _ in range(rng.choice([0, 0, 1, 8])):
            channel = rng.choice(["Chat", "Telefone", None])
            minutes = rng.choice([5, 100, 3000])
            rating = {5: 5, 100: 4, 3000: 2}[minutes] - (channel == "Telefone")
            rating = rng.choice([rating] * 8 + [3, None, 99])
            tickets.append((customer_id, channel, "Entrega", minutes, rating))

    sales += [
        (0, "1970-01-01", "", 1, "0.01"),
        (0, "2099-12-31", "Never sold before", 1, "99999999.99"),
        (None, "2024-01-01", "Item 0-0", 0, "1.00"),
    ]
    tickets += [(0, "Pombo-correio", " ", -1, None), (0, "Chat", "Entrega", None, 4)]
    return write_tables(
        output_dir,
        bronze_clientes=[
            (
                id,
                f"Cliente {id}",
                None,
                "1990-01-01",
                None,
                None,
                "2020-01-01",
                *_LINEAGE,
            )
            for id in range(num_customers)
        ],
        bronze_vendas=[(id, *sale, *_LINEAGE) for id, sale in enumerate(sales)],
        bronze_suporte=[(id, *ticket, *_LINEAGE) for id, ticket in enumerate(tickets)]
        * 2,
    )
