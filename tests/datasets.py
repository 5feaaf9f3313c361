"""Small test catalogs. All data, including the corrupted lines and archives, is synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewise.sources.catalog import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

FILES_PER_TABLE = 3

MAX_ID = 2**63 - 1
HOT_ITEM, HOT_USER = 7, 7
BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

VALID_RATING_VALUES = (0.0, 0.5, 1.0, 2.0, 2.25, 3.0, 3.0, 3.3, 3.5, 4.0, 4.0, 4.5, 5.0)
INVALID_RATING_VALUES = (None, float("nan"), float("inf"), -1.0, 5.5)
EDGE_CASE_TIMESTAMPS = (None, 0, -1, -604_800, 1_600_000_000_000, MAX_ID, -MAX_ID - 1)
TITLES = (
    None,
    "",
    "Plain (1994)",
    " Padded (2001)  ",
    '"Quoted", with a comma (1999)',
    "Tab\tand \\ backslash (1999)",
    "Two\nlines (1987)\n",
    "Years (1950) (2010)",
    "Ｗide (１９９４)",
    "Cafe\u0301 \U0001f3ac (2020)",
)
GENRES = (
    None,
    "",
    "Drama",
    "Drama",
    "drama",
    " Drama",
    "Drama|Farce",
    "Farce|Drama",
    "Farce|Farce|",
    "Féerie| Saga",
)


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows of the catalog table ``table_name`` to a single Parquet file."""
    columns = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_catalog(folder: Path, **tables: list[tuple]) -> str:
    """Write each catalog table as a directory of Parquet part files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(FILES_PER_TABLE):
            rows = tables.get(table_name, [])[part::FILES_PER_TABLE]
            write_table(
                folder / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(folder)


def make_zip(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_random_rating(rng: random.Random, users: int, items: int) -> tuple:
    def maybe_replace(value, *replacements, probability=0.03):
        return rng.choice(replacements) if rng.random() < probability else value

    return (
        maybe_replace(
            maybe_replace(rng.randrange(-2, users), HOT_USER, probability=0.3),
            None,
            MAX_ID,
        ),
        maybe_replace(
            maybe_replace(int(items * rng.random() ** 3), HOT_ITEM, probability=0.3),
            None,
            -MAX_ID,
        ),
        maybe_replace(
            rng.choice(VALID_RATING_VALUES), *INVALID_RATING_VALUES, probability=0.06
        ),
        maybe_replace(
            rng.randrange(1_500_000_000, 1_650_000_000, 1_000_000),
            *EDGE_CASE_TIMESTAMPS,
            probability=0.08,
        ),
    )


def _make_feed(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(400):
        user_id, item_id, rating, old_ts = _make_random_rating(rng, users=75, items=70)
        received_at = BASE_TIME + timedelta(hours=5 * event_id, microseconds=-1)
        delay = rng.choice((0, 60, 86_400, 86_401, 604_800, 604_801, -86_400, -86_401))
        ts = old_ts if rng.random() < 0.2 else int(received_at.timestamp()) - delay
        events.append(
            (
                event_id,
                user_id,
                item_id,
                None if rng.random() < 0.1 else rating,
                ts,
                received_at,
            )
        )
    deliveries = events + rng.choices(events, k=60)
    rng.shuffle(deliveries)
    return deliveries


def _make_rating_lines(ratings: list[tuple]) -> list[str]:
    corrupted_lines = [
        "",
        "user::movie::rating::time",
        "1::2::3",
        "1::2::3::4::5",
        "1,2,3,4",
        "1:::2::3::4",
        " 007 :: -2 :: 3.50 :: 4 ",
        '"1"::2::3,5::',
        "+1::2.0::NaN::1e3",
        "1::2::.5::４",
        "\t1::2::3.::4",
        "9223372036854775807::9223372036854775808::-0.5::-9223372036854775808",
        "1::2::3::4\r5::6::1::8\n",
    ]
    return ["::".join(map(str, row)) for row in ratings] + corrupted_lines


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables around roughly 1,500 ratings with a hot user, a hot item, many duplicates and edge-case values."""
    rng = random.Random(11)
    ratings = [_make_random_rating(rng, users=60, items=60) for _ in range(1_200)]
    ratings += [(3, 5, 4.0, 1_550_000_000)] * 250
    ratings += [
        (1_000 + n, 1_000 + n // 2, rng.choice(VALID_RATING_VALUES), None)
        for n in range(40)
    ]
    movies = [
        (item_id, rng.choice(TITLES), rng.choice(GENRES))
        for item_id in range(2, 80)
        if item_id % 9
    ]
    movie_lines = [f"{item_id}::{title}::{genres}" for item_id, title, genres in movies]
    movie_lines += [
        "",
        "7",
        "7::A",
        " 5 ::é::B::C",
        "5::z:::B",
        "5::z:::B",
        "x::Bad id::Drama",
        "2::～",
        "2::\U0001f3ac",
    ]
    rating_lines = _make_rating_lines(ratings[:300])
    edit_times = (None, BASE_TIME, BASE_TIME + timedelta(days=1))
    return {
        "ratings": ratings,
        "movies": movies,
        "probe_ratings": [
            (probe_id, *_make_random_rating(rng, users=70, items=90))
            for probe_id in range(400)
        ],
        "rating_feed": _make_feed(rng),
        "movie_edits": [
            (
                edit_id,
                rng.choice((None, *range(60, 90))),
                rng.choice(TITLES),
                rng.choice(GENRES),
                rng.choice(edit_times),
            )
            for edit_id in range(90)
        ],
        "rating_lines": [
            (line_id, rng.choice(("a.dat", "b c/d.dat", "")), line)
            for line_id, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
    }
