"""Tests for reports on a small synthetic dataset with hand-calculated expected results."""

import pytest

from cupel.bundled import REPORTS
from tests.odd_tables import write_tables
from tests.support import assert_rows

MARCH, JUNE = "2025-03-01", "2025-06-02"


def make_work(
    id,
    year,
    genres,
    score,
    popularity,
    format=None,
    episodes=None,
    title=None,
    source=None,
):
    return {
        "id": id,
        "start_date": {"year": year},
        "genres": genres,
        "average_score": score,
        "popularity": popularity,
        "format": format,
        "episodes": episodes,
        "title": {"romaji": title},
        "source": source,
    }


def page(path, collected_at, year_slice, page_number, last_page, *works):
    return {
        "file_path": path,
        "coletado_utc": collected_at,
        "ano_fatiamento": year_slice,
        "pagina": page_number,
        "page_info": {"last_page": last_page},
        "data": list(works),
    }


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


# The valid works are anime 1 (June version), 2, 3 and 6, and all manga. Anime 4 is filtered out
# for its blocked genre and anime 5 for its missing start year.
TABLES = {
    "anime_pages": [
        page(
            *("a1", MARCH, 1999, 1, 4),
            make_work(1, 1999, ["b"], 10, 5),
            make_work(2, 1990, ["a", "b"], 61, 999, "TV", 0, "Other", "MANGA"),
            make_work(4, 1999, ["a", "Hentai"], 99, 9),
            make_work(5, None, ["a"], 99, 9),
        ),
        page("a2", MARCH, 2000, 2, None, make_work(3, -5, None, None, None)),
        page(
            *("a3", JUNE, 1999, 3, 4),
            make_work(1, 1999, ["b", "a", "a"], 70, 1000, "TV", 12, " ONE ", "MANGA"),
            make_work(6, 2000, ["c"], 80, 7, "OVA", 2),
        ),
        page("a4", None, 1999, 3, 2),
    ],
    "manga_pages": [
        page(
            *("m1", MARCH, 1995, 1, 1),
            make_work(1, 1995, ["a"], 50, None, title="one"),
            make_work(2, 1999, [], 55, 3, title="One"),
            make_work(3, 2000, None, None, 9, title="one"),
        )
    ],
    "title_episode": rows(
        "parent_tconst tconst",
        *[
            ("s1", "e1"),
            ("s1", "e1"),
            ("s1", "e2"),
            ("s2", "e3"),
            ("s3", "e4"),
            ("\\N", "e1"),
        ],
    ),
    "title_ratings": rows(
        "tconst average_rating num_votes",
        *[("e1", "8", "10"), ("e1", "9", "5"), ("e2", "4", "30.9"), ("e3", "7", "40")],
        *[("e4", "74", "99"), ("e4", " 6 ", "1")],
    ),
    "title_crew": rows(
        "directors writers", ("hub", "a,b,hub,"), ("a,\\N", "hub"), ("alone", None)
    ),
}

# For a hub (h) with two leaves (l), the PageRank updates are h' = 0.15 + 1.7 l and
# l' = 0.15 + 0.425 h. The hub's offset from its fixed point of 54/37 starts at -17/37 and is
# multiplied by -0.85 in each of the ten iterations.
HUB_PAGE_RANK = 54 / 37 - 17 / 37 * 0.85**10

EXPECTED = {
    "genre_stats": [
        ("anime", "a", 3, 67.0, 70, 1000, 2),
        ("anime", "b", 2, 65.5, 61, 999, 1),
        ("anime", "c", 1, 80.0, 80, 7, 0),
        ("manga", "a", 1, 50.0, 50, None, 0),
    ],
    "genre_pair_stats": [("anime", "a", "b", 3, 70)],
    "decade_stats": [
        ("anime", -10, 1, None, None, None),
        ("anime", 1990, 2, 65.5, 61, 999),
        ("anime", 2000, 1, 80.0, 80, 7),
        ("manga", 1990, 2, 52.5, 50, 3),
        ("manga", 2000, 1, None, None, 9),
    ],
    "format_stats": [
        ("anime", "TV", 2, 65.5, 61),
        ("anime", "OVA", 1, 80.0, 80),
        ("anime", None, 1, None, None),
        ("manga", None, 3, 52.5, 50),
    ],
    "episode_bucket_stats": [
        ("2-12", 2, 75.0, 70),
        ("53+", 1, 61.0, 61),
        ("sem_info", 1, None, None),
    ],
    "adaptation_matches": [(1, 2, 2, 70, 55, 0), (2, 0, None, 61, None, None)],
    "page_gap_report": [
        ("anime", None, 1999, 3, 4, 2, 2, 1, 1),
        ("anime", None, 2000, 1, 2, 1, 1, 0, 0),
        ("manga", None, 1995, 1, 1, 0, None, 0, 0),
    ],
    "catalog_change_capture": [
        ("anime", 1, "update", 10, 70, 5, 1000),
        ("anime", 2, "delete", 61, None, 999, None),
        ("anime", 6, "insert", None, 80, None, 7),
    ],
    "series_ranking": [
        ("s1", 2, 40, 5.0, 1),
        ("s2", 1, 40, 7.0, 1),
        ("s3", 1, 1, 6.0, 3),
    ],
    "crew_influence_rank": [
        ("hub", 2, HUB_PAGE_RANK),
        ("a", 1, (3 - HUB_PAGE_RANK) / 2),
        ("b", 1, (3 - HUB_PAGE_RANK) / 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_rows(
        REPORTS[name](spark, str(write_tables(tmp_path, TABLES))), EXPECTED[name]
    )
