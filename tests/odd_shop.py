"""A small synthetic retail dataset covering the edge cases that the table schemas allow.

The data is skewed: one customer and one article each account for a third of the rows. It includes
nulls, duplicates, ties, unknown IDs, IDs that differ only in case or whitespace, IDs beyond 32
bits, future dates, a week that ends without sales, and descriptions that stress CSV escaping.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketry.sources import schemas
from tests.support import LATEST_DAY

_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "array<float>": pa.list_(pa.float32()),
}
CUSTOMERS = ["hot", "HOT", "hot ", "é", "😀", "Ａ", *[f"c{n}" for n in range(74)]]
ARTICLES = [7, 2**40, *range(95, 153)]
DESCRIPTIONS = [
    None,
    "",
    "  padded  ",
    'a "quoted", word',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "ends with a break\n",
    "#hash",
    "Größe ÉTÉ_2 naïve 日本語",
    "soft cotton " * 900,
]
MODELS = [
    f"{size}_{kind}" for size in ("small", "large") for kind in ("rank", "binary", "nn")
]


def _write_table(output_dir: Path, table: str, schema: str, rows: list) -> None:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(fields)),
        output_dir / f"{table}.parquet",
    )


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(5)
    choice = rng.choice

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_vector(size: int) -> list | None:
        return choice(
            [None, [0.0] * size, *[[rng.randint(-4, 4) / 32 for _ in range(size)]] * 8]
        )

    def make_article_row(article_id: int) -> list:
        product_type = choice(
            [None, "Dress", "dress", "Dress ", "Boots", "Beanie", "Shorts", "Belt"]
        )
        row = [
            article_id,
            skewed_choice([1, 2**35, *range(2, 12)]),
            choice([None, "Top", "TOP x"]),
            choice([3, 16, 107]),
            product_type,
        ]
        row.append(choice([None, "nan", "Tops", "tops"]))
        for _ in range(4):
            row += [choice([None, -1, 16, 107]), choice([None, "Écru", "Deep blue"])]
        row += [
            choice([None, 8]),
            choice([None, "Women's", "GIRLS", "Boy", "Ladies men", "Garment", "Home"]),
        ]
        row += [
            choice([None, "A", "a"]),
            "Range",
            1,
            choice([None, "Ladieswear", "Menswear", "menswear", "Kids"]),
        ]
        return [
            *row,
            4,
            "Floor",
            None,
            "Woven",
            DESCRIPTIONS[article_id % len(DESCRIPTIONS)],
        ]

    day_offsets = [*range(7), *range(9, 70)] * 8 + list(range(70, 720, 5))
    purchases = [
        (
            LATEST_DAY - timedelta(choice(day_offsets)),
            skewed_choice(CUSTOMERS[:-5]),
            skewed_choice(ARTICLES[:-3]),
            choice([None, 0.125, 0.25, 0.375, 1.5]),
            choice([1, 2]),
        )
        for _ in range(2500)
    ]
    purchases += purchases[:400] + [(LATEST_DAY + timedelta(1), "c1", 96, 0.5, 1)]
    purchases += [(LATEST_DAY - timedelta(40), CUSTOMERS[-5], ARTICLES[-3], None, 2)]
    known_customers = CUSTOMERS[:10] + CUSTOMERS[16:]
    known_articles = ARTICLES[:10] + ARTICLES[14:]
    shoppers = [
        (
            customer,
            choice([None, 1.0]),
            choice([None, 1.0]),
            choice([None, "-1", "ACTIVE", "active"]),
            choice([None, "Weekly", "Weekly "]),
            choice([None, -1.0, 19.0, 20.0, 29.0, 30.0, 119.0, 120.0]),
            skewed_choice(["none", None, *map(str, range(40))]),
        )
        for customer in known_customers
    ]
    candidates = [
        (
            skewed_choice(CUSTOMERS),
            choice([None, *ARTICLES]),
            choice(["browsed", "Browsed", "wishlist", "campaign"]),
            choice([None, -2.0, 0.0, 1.0, 1.0, rng.randint(0, 99) / 8]),
            rng.randint(0, 6),
        )
        for _ in range(3000)
    ]
    candidates += [(customer, 7, "clearance", 1.0, 2) for customer in CUSTOMERS[:20]]
    # Long lists of never-purchased articles create low-precision rules; a cutoff can fix some.
    candidates += [
        ("hot", 9000 + n, "lookalike", -float(n // 4), week)
        for n in range(700)
        for week in (0, 1, 3)
    ]
    candidates += [("hot", 7, "lookalike", 1.0, 1), ("hot", 7, "lookalike", -200.0, 3)]
    scores = [
        (
            skewed_choice(CUSTOMERS[:30]),
            skewed_choice(ARTICLES[:25]),
            rng.randint(-8, 8) / 8,
            choice([*MODELS, "Small_rank"]),
            choice([0, 1, 1, 2]),
        )
        for _ in range(3000)
    ]

    _write_table(output_dir, "purchases", schemas.PURCHASES, purchases)
    _write_table(output_dir, "shoppers", schemas.SHOPPERS, shoppers)
    _write_table(
        output_dir,
        "articles",
        schemas.ARTICLES,
        [make_article_row(article_id) for article_id in known_articles],
    )
    _write_table(
        output_dir,
        "submission_list",
        schemas.SUBMISSION_LIST,
        [(c, None) for c in CUSTOMERS[:60] + CUSTOMERS[:4]],
    )
    _write_table(
        output_dir,
        "article_vectors",
        schemas.ARTICLE_VECTORS,
        [
            (a, make_vector(128), make_vector(128), make_vector(512))
            for a in ARTICLES[:50]
        ],
    )
    _write_table(
        output_dir,
        "shopper_vectors",
        schemas.SHOPPER_VECTORS,
        [(c, make_vector(128), make_vector(128)) for c in CUSTOMERS[:70]],
    )
    _write_table(output_dir, "candidate_feed", schemas.CANDIDATE_FEED, candidates)
    _write_table(output_dir, "score_feed", schemas.SCORE_FEED, scores)
