"""Small input tables of mostly dirty data. All values, including the corrupt ones, are synthetic.

The data is skewed: one id, one user, one file and one group of exact duplicates each account for
a large share of their table.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.sources.columns import CATALOG_COLUMNS, RATING_COLUMNS

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
RATING_FIELDS = dict.fromkeys(RATING_COLUMNS, pa.string())
LINE_FIELDS = {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
SCHEMAS = {
    "films": dict.fromkeys(CATALOG_COLUMNS, pa.string()),
    "ratings": RATING_FIELDS,
    "rating_feed": {
        "delivery_id": pa.int64(),
        "received_at": UTC_TIMESTAMP,
        **RATING_FIELDS,
    },
    "film_changes": {
        "change_id": pa.int64(),
        "changed_at": UTC_TIMESTAMP,
        "is_delete": pa.bool_(),
        **dict.fromkeys(("id", "title", "release_date", "genres"), pa.string()),
    },
    "film_file_lines": LINE_FIELDS,
    "rating_file_lines": LINE_FIELDS,
}

FEED_START = datetime(2025, 1, 28, tzinfo=UTC)

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "7 ",
    "0",
    "-5",
    "x",
    "1999-01-01",
    str(2**63 - 1),
    str(2**63),
]
IDS = [str(number) for number in range(1, 50)] + EDGE_CASE_IDS
AMOUNTS = [
    None,
    "0",
    "-3",
    "12.5",
    "many",
    " 900 ",
    "250",
    "4000",
    "75000",
    str(2**63 - 1),
]
GENRES = [
    "Farce",
    "farce",
    "Caper",
    "Sea Story",
    "Misc. Short",
    "Épopée",
    "Back`tick",
    "null",
]
FILM_COLUMN_VALUES = {
    "title": [
        None,
        "",
        "  ",
        " Elm ",
        "ELM",
        "Oak",
        'Ash, "the" tree',
        "a\\b",
        "Öl\nund 🎬",
        "Ｚ",
    ],
    "release_date": [
        None,
        "",
        "unknown",
        "1999",
        "2001-02-30",
        "0000-01-01",
        "2001-3-4",
    ]
    + [
        "0001-01-01",
        "1999-12-31",
        "2001-03-04",
        "2014-12-31",
        "2015-01-01",
        "2020-06-15",
    ]
    * 2,
    "imdb_id": [None, "0", "tt"] * 8 + [f"tt{number}" for number in range(12)],
    "budget": AMOUNTS,
    "revenue": AMOUNTS,
    "runtime": [None, "0.0", "-4", "90.0", " 121.5", "long"],
    "vote_average": [None, "0.0", "11", "NaN", "10", "6.5", "7.25", "3.1"],
    "overview": [
        None,
        " ",
        "...",
        "a storm at sea",
        "A STORM AT SEA",
        "the heist\ngoes wrong",
        "船",
    ],
    "belongs_to_collection": [
        None,
        "junk",
        "{'name': 'No id'}",
        "{'id': 1, 'name': 'None Shall Pass', 'poster_path': None}",
        "{'id': 1, 'name': 'One'}",
        '{"id": 5000000000, "name": "Two"}',
    ],
    "production_companies": [
        None,
        "[]",
        "[{'name': 'Kin', 'id': 1}, {'name': 'Kin & Co', 'id': 1}]",
        "[{'id': 5000000000}, {'name': 'No id'}]",
        "[{'name': 'Lantern', 'id': 2}, {'name': None, 'id': 3}]",
        "{'name': 'Lantern', 'id': 2}",
    ],
    "production_countries": [
        None,
        "[{'iso_3166_1': 'XA', 'name': 'Arland'}]",
        "[{'iso_3166_1': 'XB'}, {'iso_3166_1': 'XB'}, {'name': 'Nowhere'}]",
    ],
    "spoken_languages": [
        "[]",
        "[{'iso_639_1': 'qa', 'name': ''}]",
        "[{'iso_639_1': 'qb'",
    ],
}
EDGE_CASE_GENRE_VALUES = [
    None,
    " ",
    "[]",
    "junk",
    "[{'id': 1, 'name': 'Far",
    "[{'id': 1, 'name': 'Farce'}, {'id': 2, 'name': None}]",
    "[{'id': 3}, {'id': 'x', 'name': 'Caper'}, {'id': 5000000000, 'name': 'Caper'}]",
    "{'id': 4, 'name': \"Children's\"}",
    '[{"id": 5, "name": "\\u00c9pop\\u00e9e"}]',
]
RATINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "4,5",
    " 3.5",
    "4",
    "3.75",
    "-1.5",
    "9.0",
    "0.4",
    "3000000000",
]
RATINGS += ["0.5", "2.0", "3.0"] * 2 + ["4.0", "4.5", "5.0"] * 10
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0",
    "-5",
    " 1600000000",
    "1600000000000",
    "2020-09-13T12:26:40Z",
]


def _random_genres(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_GENRE_VALUES)
    names = rng.choices(GENRES, k=rng.randint(1, 3))
    return str([{"id": GENRES.index(name), "name": name} for name in names])


def _film(rng: random.Random) -> dict:
    fields = {name: rng.choice(values) for name, values in FILM_COLUMN_VALUES.items()}
    return {
        "id": "7" if rng.random() < 0.3 else rng.choice(IDS),
        "genres": _random_genres(rng),
        **fields,
    }


def _random_rating(rng: random.Random, epoch_seconds: int) -> dict:
    user_ids = [None, "", "01", *map(str, range(1, 60))]
    return {
        "userId": "1" if rng.random() < 0.25 else rng.choice(user_ids),
        "movieId": rng.choice(rng.choice([["7"], IDS[:6], [*IDS[5:], "404", "0012"]])),
        "rating": rng.choice(RATINGS),
        "timestamp": (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else str(epoch_seconds)
        ),
    }


def _random_delivery(rng: random.Random) -> dict:
    received_at = FEED_START + timedelta(seconds=900 * rng.randrange(1000))
    delay = rng.choice(
        [0, 0, 900, 1800, 1801, 86_400, 86_401, -86_400, -86_401, 900_000]
    )
    return {
        "received_at": received_at,
        **_random_rating(rng, int(received_at.timestamp()) - delay),
    }


def _random_change(rng: random.Random, change_id: int) -> dict:
    changed_at = FEED_START + timedelta(days=rng.randrange(4))
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_delete": rng.random() < 0.3,
        **_film(rng),
    }


def _file_line_rows(file_id: int, header: list[str], rows: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerows(
        [[], header, *([row.get(name) for name in header] for row in rows)]
    )
    writer.writerows([header, [], ["short"], ["long"] * (len(header) + 2)])
    lines = buffer.getvalue().split("\n")
    return [
        {"file_id": file_id, "line_no": 3 * n, "line": line}
        for n, line in enumerate(lines)
    ]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(1)
    films = [_film(rng) for _ in range(120)]
    day_starts = [
        1_388_534_400 + 86_400 * day for day in (0, 1, 28, 29, 364, 365, 400, 2400)
    ]
    ratings = [
        _random_rating(rng, rng.choice(day_starts) + rng.randrange(86_400))
        for _ in range(2400)
    ]
    duplicate_rating = {
        "userId": "2",
        "movieId": "3",
        "rating": "4.0",
        "timestamp": "1500000000",
    }
    deliveries = [_random_delivery(rng) for _ in range(500)]
    redeliveries = [
        {**row, "received_at": row["received_at"] + timedelta(days=9)}
        for row in deliveries[:60]
    ]
    changes = [_random_change(rng, change_id) for change_id in range(60)]
    full_header = list(CATALOG_COLUMNS)
    return {
        "films": films + films[:10] + [films[0]] * 40 + [{}],
        "ratings": ratings + ratings[:50] + [duplicate_rating] * 900 + [{}],
        "rating_feed": [
            {"delivery_id": n, **row} for n, row in enumerate(deliveries + redeliveries)
        ],
        "film_changes": changes + changes[:15],
        "film_file_lines": _file_line_rows(1, full_header, films[:80])
        + _file_line_rows(2, [*reversed(full_header), "extra"], films[80:110])
        + _file_line_rows(3, ["Title", "id", "genres"], films[110:])
        + _file_line_rows(4, full_header, []),
        "rating_file_lines": _file_line_rows(1, list(RATING_COLUMNS), ratings[:400])
        + _file_line_rows(2, ["rating", "movieId"], ratings[400:500])
        + _file_line_rows(3, ["userId", "movieid", "rating"], ratings[500:520])
        + [{"file_id": 4, "line_no": 0, "line": "  "}],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to `output_dir` as Parquet. Tables missing from `rows_by_table` are empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
