"""Small edge-case datasets for every input table. All values, valid or invalid, are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from reelwise.sources.schemas import SOURCE_LAYOUTS, EXPORTS

START = datetime(2025, 1, 1, tzinfo=UTC)
START_SECONDS = int(START.timestamp())
LARGE_ID = 2**62 + 1
MISSING_MOVIE_ID = 999
HEAVY_USER_ID = 1

GENRES = ["Action", "Comedy", "Drama", "Sci-Fi", "drama", "(none given)"]
TAGS = [
    "space",
    "Space",
    "deep space",
    "red",
    "gizmo",
    "medium",
    "Ünïcode",
    "привет",
    "😀 fun",
    "￮",
    "a,b",
    'so "so"',
]
USERS = [*range(1, 31), -7, LARGE_ID]


def _make_catalogue(rng):
    movies = [
        (1, "Red Planet (2001)", "Action|Sci-Fi"),
        (2, "Red Planet (2001)", "Action|Action|"),
        (3, 'Quiet "Room", A (2010) ', None),
        (4, None, ""),
        (5, "100% Cotton_Club\\Redux", None),
        (6, "", None),
        (7, "Two\nLines\r\nand\ra return", "|Drama"),
        (8, " ÉCLAIR 😀 Ночь", "Comedy| Drama"),
        (9, "a.*b [draft] $1^", None),
        (10, "#1 \\", "Drama"),
        (-3, "Below Zero", "Drama|Sci-Fi"),
        (LARGE_ID, "Wide Screen", "Action|Comedy"),
    ]
    movies += [(100 + 2 * n, f"Copy {n}", "Comedy|Drama") for n in range(45)]
    movies += [
        (101 + 2 * n, f"Feature {n}", "|".join(rng.sample(GENRES, rng.randint(1, 3))))
        for n in range(60)
    ]
    edge_case_tags = {
        1: ["space", "Space", "zz  ", "zz  ", " lead", "in  ner", None],
        2: ["\ttabbed", " ", "  ", ""],
        3: [""],
        5: ["", ""],
        7: ["no\u00a0break", "wide\u3000space", "next\x85line", "form\ffeed\v"],
        9: [" x"],
        10: ["word " * 900 + "needle in the far end"],
        MISSING_MOVIE_ID: ["orphan"],
        None: ["nobody's"],
    }
    tags = [
        (None, movie, tag, None)
        for movie, movie_tags in edge_case_tags.items()
        for tag in movie_tags
    ]
    tags += [
        (rng.choice(USERS), 101 + 2 * rng.randrange(60), rng.choice(TAGS), n)
        for n in range(150)
    ]
    return movies, tags


def _ratings(rng, movie_ids):
    rated_ids = [movie for movie in movie_ids if movie % 7] + [MISSING_MOVIE_ID]
    rows = [
        (
            rng.choice(USERS),
            rng.choice(rated_ids),
            rng.randint(1, 10) / 2,
            rng.randrange(4),
        )
        for _ in range(900)
    ]
    rows += [
        (HEAVY_USER_ID, movie, rng.randint(1, 10) / 2, START_SECONDS - 1)
        for movie in rated_ids
    ]
    rows += [(user, 1, 5.0, START_SECONDS) for user in USERS]
    rows += [
        (40, 1, 4.0, None),
        (40, 1, 2.0, -5),
        (40, 2, 3.0, None),
        (40, 2, 3.5, None),
        (40, 2, 45.0, 9),
    ]
    rows += [
        (41, 1, float("nan"), 1),
        (41, 2, None, 1),
        (41, 3, 0.0, 1),
        (None, 1, 4.0, 1),
        (42, None, 4.0, 1),
    ]
    rows += [(43, MISSING_MOVIE_ID, 4.25, 1), (None, None, None, None)]
    return rows + rows[::50]


def _make_feed(rng, movie_ids):
    def make_event(event_id):
        received = START + timedelta(
            seconds=rng.randrange(2 * 86_400), microseconds=rng.randrange(2)
        )
        rated_at = rng.choice(
            [None, 5, int(received.timestamp()) - 3600, START_SECONDS]
        )
        rating = rng.choice([None, 45.0, 1.0, 3.0, 3.5, 4.0, 5.0])
        return (
            event_id,
            rng.choice([1, 2, 3, 50, 51, 52, None]),
            rng.choice(movie_ids[:25]),
            rating,
            rated_at,
            received,
        )

    rows = [make_event(event_id) for event_id in range(300)]
    delays = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=-1),
    ]
    rows += [
        (400 + n, 44, 1, 4.0, START_SECONDS, START + delay)
        for n, delay in enumerate(delays)
    ]
    return rows + rows[::10]


def _make_serving_tables(rng, movie_ids):
    all_movie_ids = [*movie_ids, MISSING_MOVIE_ID]
    similarity_by_pair = {
        (movie, neighbour): rng.choice([0.05, 0.2, 0.25, 0.5, 0.5, 0.625, 0.79])
        for movie in all_movie_ids[1:]
        for neighbour in rng.sample(all_movie_ids, rng.choice([0, 3, 12, 30]))
    }
    similarity_by_pair |= {(n + n % 2, n + 1 - n % 2): 0.8 for n in range(100, 150)}
    similarity_by_pair |= {
        (2, MISSING_MOVIE_ID): 1.0,
        (MISSING_MOVIE_ID, 3): 1.0,
        (4, 4): 1.0,
        (-3, LARGE_ID): 0.9,
    }
    scores = {
        (user, movie): (
            rng.choice([0.0, 2.0, 3.5, 4.1, 4.5]),
            rng.choice([0.0, 0.3, 0.6, 0.9]),
        )
        for user in [*USERS[::2], 60]
        for movie in rng.sample(all_movie_ids, rng.choice([2, 20, 35]))
    }
    scores |= {(44, 1): (4.0, 0.5), (61, MISSING_MOVIE_ID): (4.0, 0.0)}
    similarities = [(*pair, value) for pair, value in similarity_by_pair.items()]
    recommendations = [
        (*pair, als, content, 0.6 * als + 0.4 * content)
        for pair, (als, content) in scores.items()
    ]
    return similarities + similarities[::20], recommendations + recommendations[::20]


def _make_requests():
    queries = [
        "",
        "%",
        "_",
        "__%__",
        "RED",
        "red",
        "r_d",
        "red%(20",
        "100%",
        "\\",
        "b\\r",
        "a.*b",
        ".*",
        "[draft]",
    ]
    queries += [
        "$1^",
        "éclair",
        "eclair",
        "r _ н",
        "😀",
        "two_lines",
        "two%return",
        "(2010) ",
        "copy",
        "e",
    ]
    queries += ["no such thing", None]
    queries += [
        "needle in the far end",
        "word%needle",
        "drama word",
        "y drama",
        "c%o%d%a",
        "\\E",
    ]
    requests = [
        (kind, None, None, query) for kind in ("title", "keyword") for query in queries
    ]
    requests += [
        ("profile", user, None, None) for user in (1, 1, 3, 44, 44, 61, 777, None)
    ]
    requests += [
        ("similar", 1, movie, None)
        for movie in (2, 4, 101, MISSING_MOVIE_ID, 777, None)
    ]
    requests += [("other", 1, 2, "red")]
    return [
        (request_id, START, *request) for request_id, request in enumerate(requests)
    ]


def _number_lines(files):
    lines = [
        (*file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


RATING_LINES = [
    "1,2,3.5,10",
    "1,2,4,11",
    '"1","3","+4.","-1"',
    "1,4,.5e1,",
    ",2,3,4",
    "1,2,,4",
    "1,2,45,4",
    ",,,",
]
RATING_LINES += [
    "1, 2,3,4",
    "1,2,3d,4",
    "1,2,NaN,4",
    "1.0,2,3,4",
    "9223372036854775808,1,1,1",
    "5000000000,1,1,1",
]
RATING_LINES += ["1,2,3", "1,2,3,4,", '1,"2,3,4', '1,2,3,"4', "", " "]
MOVIE_LINES = [
    '1,"Red Planet (2001)",Action|Sci-Fi',
    "2,Renamed,Drama",
    "2,,",
    '4,"",""',
    "500,Old,Comedy",
]
MOVIE_LINES += [
    '500,"A ""New"", One\\",Comedy|Drama',
    f"{MISSING_MOVIE_ID}, Back ,Unheard-Of|Action",
    "501,Bare,",
]
MOVIE_LINES += [
    ",No id,Drama",
    "x,Bad id,Drama",
    '502,st"ray,Drama',
    '503,"""",""""""',
    f'504,"{'a,""' * 5000}",Drama',
]
TAG_LINES = ["1,2, spaced ,3", ',2,"😀,é",', "1,,tag,3", "1,2,,3", "1,2,tag,soon"]


def _make_source_lines():
    ratings_header, movies_header, tags_header = (
        layout.header for layout in SOURCE_LAYOUTS.values()
    )
    return _number_lines(
        {
            ("ratings", "r1.csv"): [ratings_header, *RATING_LINES, ratings_header],
            ("ratings", "r2.csv"): [
                ratings_header,
                "1,5000000000,2,",
                "-2147483648,2,1e0,",
            ],
            ("ratings", "r3.csv"): [ratings_header],
            ("movies", "m1.csv"): [movies_header, *MOVIE_LINES],
            ("tags", "t1.csv"): [tags_header, *TAG_LINES],
            ("links", "l1.csv"): ['"a,b",c', "1,x"],
        }
    )


def _make_export_lines():
    recommendations_header, similarities_header, movies_header, ratings_header = (
        layout.header for layout in EXPORTS
    )
    return _number_lines(
        {
            ("ratings_history", "a.csv"): [ratings_header, *RATING_LINES],
            ("ratings_history", "b.csv"): [ratings_header, "1,3,2,2"],
            ("ratings_history", "b.csv.tmp"): [ratings_header, "7,7,7,7"],
            ("movies_metadata", "a.csv"): [movies_header, *MOVIE_LINES, "9,Faces,😀😀"],
            ("recommendations", "a.csv"): [recommendations_header],
            ("similarities", "_started"): [similarities_header, "1,2,0.5"],
        }
    )


def _make_embeddings(rng):
    vectors = [[rng.gauss(0.2, 1) for _ in range(64)] for _ in range(40)]
    base = vectors[0]
    vectors += [base] * 25 + [[2 * value for value in base], [-value for value in base]]
    vectors += [
        None,
        [],
        base[:63],
        [0.0] * 64,
        *([value, *base[1:]] for value in (None, float("nan"), float("inf"))),
    ]
    return list(enumerate(vectors))


def build() -> dict[str, list[tuple]]:
    """Build the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    movies, tags = _make_catalogue(rng)
    movie_ids = [movie[0] for movie in movies]
    similarities, recommendations = _make_serving_tables(rng, movie_ids)
    keywords = [
        None,
        [],
        [None],
        [""],
        ["Drama", "Drama", None],
        ["drama"],
        ["ctio", "space"],
        ["space", "ctio"],
    ]
    keywords += [["%"], ["y Dra"], ["😀", "far end"], ["no such thing"]]
    return {
        "movies": movies,
        "movie_tags": tags,
        "ratings": _ratings(rng, movie_ids),
        "rating_feed": _make_feed(rng, movie_ids),
        "user_preferences": [
            *enumerate(keywords, 2),
            (HEAVY_USER_ID, ["a"]),
            (70, ["Sci"]),
        ],
        "lookup_requests": _make_requests(),
        "stored_similarities": similarities,
        "stored_recommendations": recommendations,
        "source_lines": _make_source_lines(),
        "export_lines": _make_export_lines(),
        "embeddings": _make_embeddings(rng),
    }
