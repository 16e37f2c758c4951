"""Small raw tables with nulls, duplicates, ties and malformed values.

All data is synthetic. Values are sampled from short lists to produce duplicate keys and skew:
a third of the rows share one series, person, title or job.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cupel.sources.datasets import SCHEMAS

MISSING_VALUES = [None, "\\N"]
EDGE_CASE_INTEGERS = [
    *MISSING_VALUES,
    " 7 ",
    "+4",
    "07",
    "3.0",
    "1.9",
    ".5",
    "-2.5",
    "12a",
    "1e3",
    "1,204",
]
EDGE_CASE_INTEGERS += ["3000000000", "2147483647", "-1", "0", " ", "5.", "5000"]
EDGE_CASE_RATINGS = [
    *MISSING_VALUES,
    " 6.4 ",
    "NaN",
    "74",
    "-1",
    "7,5",
    "10",
    "0",
    "1e0",
    "8.25",
]
NAMES = [
    *MISSING_VALUES,
    "Épico",
    "Épico",
    'say "hi',
    "a,b",
    "back\\",
    " pad ",
    "月",
    "🌙",
    "～",
]
GENRES = ["Action", "Comedy", "Drama", "Horror", "drama", "Drama ", "Épico", "🌙", "～"]
COLLECTION_TIMESTAMPS = [
    None,
    "2025-03-02T00:00:00Z",
    "2025-03-09T00:00:00Z",
    "2025-06-01",
]
PAGE = '{"pagina": 1, "data": [{"id": 1, "genres": ["a", null]}, null]}'
EDGE_CASE_FILES = {
    "anime/year_1.json": f"{PAGE}\r\n\n{PAGE}{PAGE}\r{PAGE[:20]}\n[{PAGE}]\n{{}}",
    "anime/year_ 2+%.json": f" {PAGE} ",
    "manga/year_3.json": "",
    "manga/old/year_4.json": PAGE,
    "titles/a.csv": "é\n \n",
}


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every raw table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, schema in {
        **SCHEMAS,
        "landing_files": "file_path string, body string",
    }.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(DataType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=64)
    return folder


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    changes = [generator.change(number) for number in range(400)]
    return {
        "title_episode": generator.repeated(generator.episode, 400),
        "title_ratings": generator.repeated(generator.rating, 250),
        "title_basics": generator.repeated(generator.basics, 200),
        "title_crew": generator.repeated(generator.crew, 200),
        "title_principals": generator.repeated(generator.credit, 400),
        "name_basics": generator.repeated(generator.person, 60),
        "rating_changes": changes + generator.choices(changes, k=60),
        "anime_pages": [generator.page("anime", number) for number in range(60)],
        "manga_pages": [generator.page("manga", number) for number in range(60)],
        "run_reports": [generator.report(number) for number in range(80)],
        "landing_files": [
            {"file_path": path, "body": body} for path, body in EDGE_CASE_FILES.items()
        ],
    }


class _RowGenerator(random.Random):
    def either(self, edge_cases: list, default, probability: float = 0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def repeated(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10) + [{}]

    def identifier(
        self, prefix: str, cardinality: int, hot_key_rate: float = 0.0
    ) -> str | None:
        number = 1 if self.random() < hot_key_rate else self.randint(1, cardinality)
        return self.either(MISSING_VALUES, f"{prefix}{number:07d}", 0.06)

    def integer(self, low: int, high: int) -> str | None:
        return self.either(EDGE_CASE_INTEGERS, str(self.randint(low, high)))

    def score(self) -> str | None:
        return self.either(
            EDGE_CASE_RATINGS, self.choice(["2.1", "4.1", "6.1", "7.0", "7.3", "9.3"])
        )

    def people(self) -> str | None:
        person_ids = [
            self.identifier("px", 40, 0.2) or "" for _ in range(self.randint(1, 4))
        ]
        return self.either(MISSING_VALUES, ",".join(person_ids))

    def episode(self) -> dict:
        return {
            "tconst": self.identifier("tx", 200),
            "parent_tconst": self.identifier("tx", 25, 0.35),
            "season_number": self.integer(1, 4),
            "episode_number": self.integer(1, 9),
        }

    def rating(self) -> dict:
        votes = self.integer(5, 7)
        title_id = self.identifier("tx", 200)
        return {"tconst": title_id, "average_rating": self.score(), "num_votes": votes}

    def basics(self) -> dict:
        return {
            "tconst": self.identifier("tx", 180),
            "title_type": self.choice(
                [*MISSING_VALUES, "tvEpisode", "movie", "Movie", "tvSeries", "01"]
            ),
            "primary_title": self.choice(NAMES),
            "original_title": self.choice(NAMES),
            "is_adult": self.integer(0, 0),
            "start_year": self.integer(1999, 2001),
            "end_year": self.choice(MISSING_VALUES),
            "runtime_minutes": self.integer(20, 21),
            "genres": self.choice(
                [*MISSING_VALUES, "Drama", "Drama,,Drama", " Action,Drama,"]
            ),
        }

    def crew(self) -> dict:
        title_id = self.identifier("tx", 150)
        return {
            "tconst": title_id,
            "directors": self.people(),
            "writers": self.people(),
        }

    def credit(self) -> dict:
        return {
            "tconst": self.identifier("tx", 200),
            "ordering": self.integer(1, 2),
            "nconst": self.identifier("px", 150, 0.2),
            "category": self.choice(
                [None, "actor", "actress", "self", "Actor", "writer"]
            ),
            "job": self.choice(NAMES),
            "characters": self.choice(NAMES),
        }

    def person(self) -> dict:
        return {
            "nconst": self.identifier("px", 50),
            "primary_name": self.choice(NAMES),
            "birth_year": self.integer(1948, 1962),
        }

    def change(self, number: int) -> dict:
        changed_at = datetime(2025, 3, 8) + timedelta(hours=13 * self.randint(0, 70))
        delay = timedelta(seconds=self.choice([5, 3600, 3601, 86_400 * 30]))
        return {
            "change_id": number,
            "tconst": self.identifier("tx", 60, 0.35),
            "op": self.either(
                [None, "UPSERT", "delete", "delete", "delete"], "upsert", 0.3
            ),
            "average_rating": self.either(
                EDGE_CASE_RATINGS, self.choice(["7.0", "7.3"]), 0.1
            ),
            "num_votes": self.integer(5, 900),
            "changed_at": self.either([None], changed_at, 0.05),
            "published_at": changed_at + delay,
        }

    def page(self, kind: str, number: int) -> dict:
        records = [
            self.either([None], self.record(), 0.04) for _ in range(self.randint(1, 9))
        ]
        collected_at = self.choice(COLLECTION_TIMESTAMPS)
        return {
            "file_path": f"{kind}/year_{self.randint(1, 9)}_{number}.json",
            "fonte": self.choice([None, "c1", "c1", "C1"]),
            "ano_fatiamento": self.either(
                [None, number], self.randint(2000, 2002), 0.3
            ),
            "pagina": self.either([None, 0, -1, 5000, 2**31 - 1], self.randint(1, 3)),
            "coletado_utc": collected_at,
            "page_info": self.either([None], {"last_page": self.choice([None, 2, 4])}),
            "data": self.either([None, []], records, 0.1),
        }

    def record(self) -> dict:
        genres = self.choices(GENRES, k=self.randint(0, 5))
        shared_titles = ["Untitled", " untitled", "", " ", None, "ONE", "one ", "Two"]
        variants = ("romaji", "english", "native")
        title = {
            name: self.either(shared_titles, f"t{self.randint(1, 500)}", 0.25)
            for name in variants
        }
        year = self.either([None, -5, 1955], self.randint(1985, 2024))
        return {
            "id": self.either(
                [None, -5, 2**63 - 1, -(2**63)], self.randint(1, 170), 0.05
            ),
            "format": self.choice([None, "TV", "tv", "OVA"]),
            "source": self.choice([None, "MANGA", "MANGA", "manga"]),
            "country_of_origin": self.choice([None, "JP"]),
            "title": self.either([None], title, 0.05),
            "start_date": self.either([None], {"year": year, "month": 4}, 0.05),
            "genres": self.either(
                [None, ["Hentai", None], ["Drama", None], ["hentai"]], genres
            ),
            "episodes": self.choice([None, -1, 0, 1, 2, 12, 13, 24, 25, 52, 53]),
            "average_score": self.either(
                [None], self.choice([0, 55, 61, 62, 100]), 0.25
            ),
            "popularity": self.choice([None, -3, 0, 1, 999, 1000, 1000, 2**31 - 1]),
            "favourites": self.choice([None, 3, 2**31 - 1]),
        }

    def report(self, number: int) -> dict:
        events = [
            self.either([None], self.event(), 0.03) for _ in range(self.randint(0, 6))
        ]
        return {
            "file_path": f"reports/{number}.json",
            "job_name": self.choice(["nightly", "nightly", "weekly"]),
            "run_id": f"202505{self.randint(1, 20):02d}T000000Z",
            "run_events": events,
        }

    def event(self) -> dict:
        details = [
            None,
            "",
            "[1]",
            '{"column": "id"}',
            '{"error": "gone", "column": null}',
        ]
        details += [
            '{"column": "id"',
            '{"column": "a"}{"column": "b"}',
            "{'column': 'id'}",
        ]
        checks = [
            self.either(
                [None],
                {"rule": "range", "passed": passed, "detail": self.choice(details)},
            )
            for passed in self.choices([None, True, False], k=self.randint(0, 3))
        ]
        return {
            "event": self.choice(
                [None, "Layer", "layer", "layer", "quality", "quality"]
            ),
            "layer": self.choice([None, "silver", "silver"]),
            "table_name": self.choice([None, "a", "a"]),
            "row_count": self.choice([None, 0, 49, 50, 100, 150, 151]),
            "seconds": 0.5,
            "status": "ok",
            "checks": self.either([None], checks),
        }
