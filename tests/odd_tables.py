"""Small raw tables covering edge cases. All names, figures and malformed strings are synthetic test data."""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.sources.tables import CATALOG_COLUMNS, RATINGS_HEADER, SCHEMAS

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "double",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}
NBSP = "\N{NO-BREAK SPACE}"
SECONDS_PER_DAY = 86_400
NOON_EPOCH = 1_600_000_000 // SECONDS_PER_DAY * SECONDS_PER_DAY + SECONDS_PER_DAY // 2


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def page(film_id: int, fields: dict | None = None, **overrides) -> str:
    """Return a film's wiki page as a JSON string."""
    defaults = {
        "imdb_link": f"https://titles.example/tt{film_id:07d}/",
        "title": f"Film {film_id}",
        "Director": "Ann Ash",
    }
    return json.dumps(
        defaults | (fields or {}) | overrides, ensure_ascii=film_id % 2 == 0
    )


def genres(*names: str) -> str:
    return json.dumps(
        [{"id": genre_id, "name": name} for genre_id, name in enumerate(names)]
    )


def make_catalog_fields(film_id: int, **overrides: str | None) -> list[str | None]:
    """Return the raw fields of a valid catalog row, with any overrides applied."""
    defaults = {
        "adult": "False",
        "budget": str(1000 * film_id),
        "genres": genres("Drama", "Comedy" if film_id % 2 else "Horror"),
        "id": str(film_id),
        "imdb_id": f"tt{film_id:07d}",
        "original_language": "qa",
        "overview": f"Story number {film_id}.",
        "popularity": "1.5",
        "release_date": f"{1990 + film_id % 35}-06-15",
        "revenue": str(3000 * film_id),
        "runtime": "90.0",
        "title": f"Film {film_id}",
        "video": "False",
        "vote_average": "6.5",
        "vote_count": "10",
    }
    return [(defaults | overrides).get(name) for name in CATALOG_COLUMNS]


def to_csv_record(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def add_row_numbers(rows: list) -> list[tuple]:
    """Prepend an increasing, non-consecutive row number to each row."""
    return [
        (3 * index + 1, *(row if isinstance(row, (list, tuple)) else [row]))
        for index, row in enumerate(rows)
    ]


def _wiki_texts() -> list[str]:
    extras = [f"Extra {letter}" for letter in "ABCDEFGHIJKL"]
    return [
        page(
            1,
            {
                "Budget": "$10–12 million",
                "Box office": ["US$3", "million"],
                "Release date": "July 11, 1990",
            },
        ),
        page(
            1,
            {
                "Budget": None,
                "Box office": "US$3 million",
                "Starring": ["Only Later"],
                "a.b`c": 1,
            },
        ),
        page(
            1,
            {
                "Budget": "$10–12 million",
                "Box office": ["US$3", "million"],
                "Release date": "July 11, 1990",
            },
        ),
        page(
            2,
            {
                "Budget": f"$6 [2]{NBSP}million",
                "Box office": "$6 [2] million",
                "Length": "1h 35m",
                "url": 7,
            },
        ),
        page(
            3,
            {
                "Released": None,
                "Release date": "2001",
                "Running time": 95,
                "Budget": {"a": "$1,000"},
            },
        ),
        page(
            4,
            {
                "Release date": "March 12, 1999",
                "Language": '["a"]',
                "Box office": True,
                "Budget": [],
            },
        ),
        page(
            5,
            {
                "Release date": ["4 July 1996", "(", "1996-07-04", ")"],
                "Language": ["a"],
                "Running time": "",
            },
        ),
        page(
            6,
            {
                "Release date": "February 31, 1999",
                "Language": "a",
                "Budget": "$1.234.567",
                "budget": "$9,000",
            },
        ),
        page(
            7,
            {
                "Written by": None,
                "Story by": "Bo Birch",
                "Writer(s)": ["Bo Birch"],
                "Language": [],
            },
        ),
        page(
            8,
            {
                "Hangul": "한",
                "McCune–Reischauer": None,
                "McCune-Reischauer": ["a", ""],
                "French": 1.5,
            },
        ),
        page(
            9,
            {
                "Starring": [
                    f" Cy{NBSP} Cedar[1] (voice)",
                    "",
                    "(none)",
                    "Cy Cedar",
                    "CY CEDAR",
                ],
                "": "empty key",
            },
        ),
        page(
            10,
            {
                "Director": ["Ann Ash", "Di Dogwood"],
                "Running time": "90 minutes\n",
                "Budget": "$1,234 million",
            },
        ),
        page(11, {"Director": None, "title": None, "Release date": "0000"}),
        page(12, {"No. of episodes": None}),
        page(13, {"title": " FILM 13", "Based on": ['"quoted" \\ \n \U0001f3ac']}),
        *(
            page(
                20 + n,
                Starring=[*extras[n : n + 9], "Cy Cedar"],
                Released=str(2000 + n),
            )
            for n in range(4)
        ),
        *(
            page(
                30 + n, Starring=[f"Link {n}", f"Link {n + 1}" if n < 5 else "Extra A"]
            )
            for n in range(6)
        ),
        page(40, Starring=["Far One", "Far Two"]),
        page(41, Starring="Lone Star"),
        page(
            50,
            title="Café \U00020000 Noir (film)",
            Released="2010",
            Length="90 minutes",
        ),
        page(51, title="Twin", Released="2011"),
        page(52, title="(film)", Released="2011"),
        page(53, title="X", Released="2011"),
        page(60, imdb_link="no id here", title="Twin", Released="2012"),
        page(61, imdb_link=None),
        page(62, imdb_link=["tt0000062"]),
        page(63, imdb_link="TT0000063 tt00000145"),
        "{}",
        "null",
        "",
        f"[{page(70)}]",
        f"{page(71)} and more",
        page(72)[:-1],
        f'{page(73)}, "x": 1',
        f"{page(74)}}}] junk",
        f"{page(75)}] junk",
    ]


def _catalog_rows() -> list[list[str | None]]:
    unsplit_row = make_catalog_fields(45, overview="First half")
    return [
        make_catalog_fields(1, budget="0", revenue="0", runtime="0"),
        make_catalog_fields(1, budget="0", revenue="0", runtime="0"),
        make_catalog_fields(1, title="Film One", tagline=""),
        make_catalog_fields(1, id="101"),
        make_catalog_fields(
            2, budget=" +0 ", runtime="-0.0", revenue=None, video="True", title=""
        ),
        make_catalog_fields(
            3,
            popularity="1e-3",
            vote_count="9223372036854775807",
            release_date="0001-01-01",
            title="NA",
        ),
        make_catalog_fields(4, release_date="1964-12-31"),
        make_catalog_fields(4, release_date="1965-01-01", id="104"),
        make_catalog_fields(
            5, release_date="1960-01-01", video="true", original_language=""
        ),
        make_catalog_fields(
            6,
            genres='[{"id": 1, "name": "Drama"}, {"id": 2, "na',
            belongs_to_collection='{"name": "S"}',
        ),
        make_catalog_fields(
            7,
            genres='[7, {"name": ""}, {"name": 1}, {"code": "c", "name": "A"}, {"id": 2, "name": "A"}]',
        ),
        make_catalog_fields(
            8,
            genres='{"name": "Drama"}',
            belongs_to_collection=genres("S"),
            spoken_languages="[] x",
        ),
        make_catalog_fields(
            9,
            id=None,
            overview='Line one,\n"two" \\ three  ' + "long " * 9000,
            tagline=" padded ",
        ),
        make_catalog_fields(
            10,
            release_date="1991-06-15",
            production_companies='[{"id": 1, "name": "A"}]}] junk',
        ),
        make_catalog_fields(11, release_date=None, title=None),
        make_catalog_fields(13, id="1"),
        make_catalog_fields(14, id="-14"),
        *(make_catalog_fields(film_id) for film_id in (20, 21, 22, 30, 31)),
        make_catalog_fields(23, release_date="1950-01-01"),
        make_catalog_fields(32, adult="True"),
        make_catalog_fields(33, adult="False "),
        make_catalog_fields(34, adult=None, budget=None),
        make_catalog_fields(
            35, budget="1.0", id="9223372036854775808", release_date="2021-02-29"
        ),
        make_catalog_fields(
            36,
            popularity="NaN",
            revenue="1e999",
            runtime="1d",
            vote_average=" ",
            release_date="2020-1-1",
        ),
        make_catalog_fields(37, release_date="0000-01-01", vote_count="\t1"),
        [*unsplit_row[:9], *[None] * 12],
        [" and second half", *unsplit_row[9:], *[None] * 8],
        make_catalog_fields(
            80, imdb_id=None, title="CAFÉ noir!", release_date="2011-01-01"
        ),
        make_catalog_fields(81, imdb_id="0", title="Twin", release_date="2010-01-01"),
        make_catalog_fields(82, imdb_id="0", title="Twins", release_date="2011-01-01"),
        make_catalog_fields(83, imdb_id="", title="twin", release_date="2012-12-31"),
        make_catalog_fields(
            84, imdb_id="tt0000041 ", title="Y", release_date="2011-01-01"
        ),
        make_catalog_fields(
            85, imdb_id="TT0000040", title="Tiwn", release_date="2011-01-01"
        ),
    ]


def _ratings() -> list[tuple]:
    rng = random.Random(7)
    movies = [1, 2, 3, 5, 6, 7, 10, 20, 21, 22, 101, 900]
    valid_ratings = [
        (
            user,
            movie,
            rng.choice([2.0, 3.5, 4.0, 4.5, 5.0]),
            NOON_EPOCH + rng.randrange(500) * SECONDS_PER_DAY,
        )
        for user in range(1, 41)
        for movie in rng.sample(movies, rng.randrange(1, 12))
    ]
    burst_ratings = [
        (500 + user, 1, 0.5, NOON_EPOCH + 600 * SECONDS_PER_DAY + user)
        for user in range(12)
    ]
    session_ratings = [
        (99, 2, 3.0, NOON_EPOCH + offset) for offset in (0, 0, 1800, 3601, 5000)
    ]
    invalid_ratings = [
        (1, 1, value, NOON_EPOCH) for value in (None, 0.0, -0.0, -1.0, 3.7, 10.0)
    ]
    non_finite_ratings = [
        (1, 1, float(text), NOON_EPOCH) for text in ("nan", "nan", "inf", "-inf")
    ]
    edge_case_epochs = (
        None,
        0,
        -1,
        1,
        4_102_444_799,
        4_102_444_800,
        NOON_EPOCH * 1000,
        2**63 - 1,
        -(2**63),
    )
    return [
        *valid_ratings,
        *valid_ratings[:9],
        *burst_ratings,
        (2, 1, 4.0, NOON_EPOCH + 600 * SECONDS_PER_DAY),
        *session_ratings,
        *invalid_ratings,
        *non_finite_ratings,
        *((3, 30, 1.0, epoch) for epoch in edge_case_epochs),
        (2**40, 2**41, 1.5, NOON_EPOCH),
        (2**40, 2**41, 2.5, NOON_EPOCH),
        (-5, -14, 5.0, NOON_EPOCH),
        (None, 901, 3.0, NOON_EPOCH),
        (4, None, 3.0, NOON_EPOCH),
        (None, None, None, None),
        (None, None, None, None),
    ]


def _links() -> list[tuple]:
    off_by_one_links = [(film_id, film_id + 1, film_id) for film_id in (20, 21, 22)]
    chained_links = [
        (200 + index, 200 + index + step, 200 + index)
        for index in range(12)
        for step in (0, 1)
    ]
    return [
        *[
            (1, 1, 1),
            (1, 1, 1),
            (2, 2, 3),
            (2, 2, 2),
            (5, 5, 6),
            (900, 7, 7),
            (901, None, 999),
            (7, None, 7),
        ],
        *[
            (10, 10_000_000, None),
            (None, -1, 31),
            (None, None, None),
            (None, 0, None),
            (101, None, 1),
            (6, None, 1),
        ],
        *off_by_one_links,
        *chained_links,
    ]


def _catalog_feed() -> list[tuple]:
    def make_update(day: int | None, film_id: int, **overrides: str | None) -> tuple:
        return day and datetime(2025, 1, day), to_csv_record(
            make_catalog_fields(film_id, **overrides)
        )

    return [
        (datetime(2025, 1, 1), ",".join(CATALOG_COLUMNS)),
        (datetime(2025, 1, 1), ""),
        make_update(5, 1, title='New, "better"\ntitle \\'),
        make_update(3, 1, title="Late and older"),
        make_update(5, 2, revenue="1"),
        make_update(5, 2, revenue="2", tagline="N/A"),
        make_update(6, 2, revenue="2", popularity="9"),
        make_update(9, 20, adult="True"),
        make_update(2, 20, title="Must not come back"),
        make_update(2, 21, adult="True"),
        make_update(4, 21),
        make_update(2, 22, imdb_id="tt0009999"),
        make_update(2, 23),
        make_update(2, 40),
        make_update(2, 40),
        make_update(None, 41),
        make_update(2, 41, id="NULL"),
        make_update(2, 41, adult="false"),
        make_update(2, 41, budget="NA"),
        (datetime(2025, 1, 2), to_csv_record(make_catalog_fields(41)[:9])),
        (datetime(2025, 1, 2), to_csv_record([*make_catalog_fields(41), ""])),
        (datetime(2025, 1, 2), "   "),
    ]


def _rating_feed() -> list[tuple]:
    recent_epoch = NOON_EPOCH + 700 * SECONDS_PER_DAY
    valid_lines = [
        f"1,1,0.5,{recent_epoch}",
        f"1,1,0.5,{recent_epoch}",
        f" 77 , +2 , 4 , {recent_epoch} ",
        "99,2,5.0,5",
        f"99,2,3.0,{NOON_EPOCH + 5000}",
    ]
    edge_case_lines = [
        ",,,",
        "NA,N/A,NaN,null",
        f"1,1,.5e1,{recent_epoch}000",
        "1,1,7,-62135596801",
        "1,1,1.,253402300799",
    ]
    malformed_lines = [" ", "1,1,3", "1,1,3,5,9", "1,1,1e999,9"]
    malformed_lines += [
        f"{user},1,3,9" for user in ("four", "1.0", '"1"', "\t1", 2**63)
    ]
    return [
        *((1, line) for line in [RATINGS_HEADER, *valid_lines, ""]),
        *((2, line) for line in [RATINGS_HEADER, *edge_case_lines, valid_lines[0]]),
        *((5, line) for line in [RATINGS_HEADER, *malformed_lines]),
    ]


def _crew_credits() -> list[tuple]:
    names = ["Ada Alder", "Alder, Ada", "A. Alder[1]", "", " (uncredited)", None, "?"]
    variant_credits = [
        (f"tt{n:07d}", 2000 + n, "sound", name, n % 2 or None)
        for n, name in enumerate(names)
    ]
    colleague_credits = [
        (*credit[:2], None, "Bo Birch", 2) for credit in variant_credits
    ]
    return [
        *variant_credits,
        *variant_credits[:2],
        *colleague_credits,
        (None, None, None, "Bo Birch", None),
    ]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the rows of every raw table, keyed by table name. Tables with row numbers are in reverse order."""
    return {
        "wiki_records": add_row_numbers(_wiki_texts())[::-1],
        "film_catalog": add_row_numbers(_catalog_rows())[::-1],
        "ratings": _ratings(),
        "film_links": _links(),
        "catalog_feed": add_row_numbers(_catalog_feed())[::-1],
        "rating_feed": add_row_numbers(_rating_feed())[::-1],
        "crew_credits": add_row_numbers(_crew_credits())[::-1],
    }
