"""Small raw test tables with injected signals and many edge-case rows. All names, IDs and texts are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.schemas import (
    CORE_ATTRIBUTES,
    PROFILE_METRIC_COLUMNS,
    TABLE_SCHEMAS,
)

Tables = dict[str, list[dict]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
EXTRA_COLUMNS = {
    "attributes_train": dict.fromkeys(
        ["attire", "twin_of_hastv", "dogsallowed"], "string"
    )
}

LEXICON_SCORES = {
    "awful": -4,
    "hated": -3,
    "bad": -3,
    "rude": -2,
    "slow": -1,
    "okay": 0,
    "fine": 1,
    "like": 2,
    "good": 2,
    "tasty": 3,
    "loved": 3,
    "loving": 2,
    "superb": 5,
    "top-notch": 4,
    "can't miss": 3,
    "not worth the trip": -3,
    "!!!": 2,
}
FILLER_WORDS = (
    "the and soup pizza was very service café don't waiter's 3.5 a_b not it".split()
)
CITY_EFFECTS = {
    "Alder": 0.6,
    "Birch": -0.6,
    "birch": -0.6,
    "Cedar ": 0.0,
    "Élm": 0.2,
    "": 0.0,
    None: 0.0,
}
CLOSING_HOURS = {
    "['Pizza', 'Restaurants']": 22,
    "['Restaurants', 'Pizza']": 22,
    "['Food', 'Bakeries']": 13,
    "['Fast Food', 'Restaurants']": 23,
    "['Food', 'Coffee & Tea']": 16,
}

EDGE_CASE_BUSINESSES = [
    {"stars": None, "hours": "[]", "categories": "[]"},
    {"stars": math.nan, "hours": "", "categories": ""},
    {"stars": math.inf, "latitude": math.nan, "categories": None},
    {
        "latitude": 91.0,
        "review_count": None,
        "is_open": None,
        "categories": "['Restaurants']",
    },
    {
        "hours": "['Saturday 18:0-2:0', 'Sunday 0:0-0:0', 'Sunday 0:0-0:0']",
        "postal_code": "",
        "neighborhood": None,
    },
    {
        "hours": "['Monday 9:0-', 'Funday 99:99-0:7', 'Friday ٩:0-17:0', closed]",
        "neighborhood": "Unknown",
    },
    {
        "categories": "['Food', \"Farmers' Stalls\", 'Food']",
        "postal_code": None,
        "longitude": None,
    },
    {
        "categories": "['Soul Food',  'Restaurants',\t'Bars', ]",
        "postal_code": "lonely",
        "neighborhood": "",
    },
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    "?!",
    "GOOD\r\nsoup\nbad\r",
    ' "good", \\ back\\"slash ',
    "don’t\u00a0like\tit",
    "good good",
    "Вкусно 好吃 😀 ½ cafe\u0301 Straße",
    "good and hot soup",
    "'quoted' rock'n'roll''s",
    "good soup bad " * 16 + "soup " * 900,
]
EDGE_CASE_SLOTS = [
    None,
    "",
    "[]",
    "['']",
    "['Fri-0:']",
    "['Fri-0:2', ]",
    "[ 7 ]",
    "['a:1234567890']",
    "['a:b: 03 ', 'a:-1']",
]

REVIEW_HEADER = ",funny,user_id,review_id,text,business_id,stars,review_date,useful,record_type,cool"
BUSINESS_HEADER = "neighborhood,business_id,hours,is_open,address,categories,city,review_count,name,longitude,state"

# Synthetic CSV exports that are deliberately malformed.
CSV_FILES = [
    ("review", 5, None),
    ("review", 5, ""),
    ("review", 5, REVIEW_HEADER + "\n"),
    (
        "review",
        9,
        REVIEW_HEADER
        + '\r\n1,0,u1,r1,"two\r\nlines, ""quoted"" \\",b1,5,2017-01-02,+1,review,-1\r\n'
        '2,five,NA,new1,"NA",b1,"4,5",2017-02-30,99999999999,review, 1\r\n'
        "3,0,u1,,no id,b1,3,2017-01-02,0,review,0\r\n4,0,u1,short\r\n"
        "5,0,u1,long,text,b1,3,2017-01-02,0,review,0,extra\r\n"
        'x,0,u2,new2,"",,1.0,2017-1-2,,review,\r\n6,0,u2,new2," lone\rreturn ",b2,2,2016-02-29,1,review,"7"',
    ),
    (
        "review",
        2,
        REVIEW_HEADER
        + "\n1,0,u1,r1,late and older,b1,1,2017-01-02,0,review,0\n2,,,r2,,,,,,,\n",
    ),
    (
        "review",
        9,
        REVIEW_HEADER
        + '\n1,0,u3,new1,"same hour\n\nlater file",b3,4,2017-03-01,0,review,0\n',
    ),
    (
        "business",
        1,
        f",{BUSINESS_HEADER},stars,latitude,postal_code,record_type\n"
        '1,,c1,"[\'Monday 9:0-17:0\']",1, 1 Main St ,[],Alder,12+,"A ""B""",-1.5e1,XX,4.0,.5,00123,business\n'
        "2,,NA,,1,,,Alder,1,No id,1,XX,4,1,1,business\n"
        "3,,c2,,yes,,,Alder,3,Odd numbers,NaN,XX,4d,1.,007,business",
    ),
    (
        "business",
        1,
        f'"",source_row_id,{BUSINESS_HEADER},latitude,postal_code,record_type\n1,x,N,c3,,0,,,B,3,C,1,Y,2,Q 1,b\n',
    ),
]


def _make_text(rng: random.Random, stars: float, n_words: int) -> str:
    sentiment_words = [word for word in LEXICON_SCORES if word.isalpha()]
    weights = [
        math.exp(-((LEXICON_SCORES[word] - 2 * (stars - 3)) ** 2) / 4)
        for word in sentiment_words
    ]
    words = [
        (
            rng.choices(sentiment_words, weights)[0]
            if rng.random() < 0.3
            else rng.choice(FILLER_WORDS)
        )
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + rng.choice([".", "!", "\n"])


def _make_business(rng: random.Random, index: int) -> tuple[dict, dict]:
    city = rng.choices(list(CITY_EFFECTS), [8, 8, 1, 3, 3, 1, 1])[0]
    categories = rng.choice(list(CLOSING_HOURS))
    attributes = {
        name: rng.choices(["True", "False", "", None], [60, 60, 1, 1])[0]
        for name in CORE_ATTRIBUTES
    }
    review_count = rng.randint(3, 80)
    quality = (
        2.2
        + CITY_EFFECTS[city]
        + review_count / 50
        + 0.5 * (attributes["wifi"] == "True")
        + rng.gauss(0, 0.3)
    )
    opening_hours = [
        f"{day}day 8:{rng.choice([0, 30])}-{CLOSING_HOURS[categories]}:0"
        for day in ("Mon", "Tues", "Fri", "Sun")
    ]
    business = {
        "business_id": f"b{index}",
        "row_id": 1000 - 7 * index,
        "name": f"Place {index}",
        "neighborhood": rng.choice(["North", "South", "north", "", None, None]),
        "city": city,
        "state": rng.choice(["XX", "YY", ""]),
        "postal_code": rng.choice(["001", "001", "002", "Q 1"]),
        "latitude": rng.uniform(-0.4, 0.4),
        "longitude": rng.uniform(-0.4, 0.4),
        "categories": categories,
        "hours": (
            str(opening_hours[: rng.randint(3, 4)]) if rng.random() < 0.7 else None
        ),
        "is_open": rng.randint(0, 1),
        "review_count": review_count,
        "stars": min(max(round(2 * quality) / 2, 1.0), 5.0),
    }
    return business, attributes


def _make_reviews(
    rng: random.Random, businesses: list[dict], n_reviews: int
) -> list[dict]:
    reviews = []
    for index in range(n_reviews):
        business = (
            businesses[-1]
            if rng.random() < 0.3
            else rng.choice(businesses[: -len(businesses) // 10])
        )
        candidate_ids = [business["business_id"], None, "nowhere", "b0", "b299"]
        stars = min(max(round(business["stars"] + rng.gauss(0, 0.9)), 1), 5)
        reviews.append(
            {
                "row_id": 3 * index - 10,
                "review_id": f"r{index % (n_reviews - 5)}",
                "business_id": rng.choices(candidate_ids, [96, 1, 1, 1, 1])[0],
                "user_id": rng.choices(
                    [f"u{rng.randrange(140)}", "u0", None, "U1"], [80, 16, 2, 2]
                )[0],
                "stars": rng.choices([stars, 0, None], [98, 1, 1])[0],
                "review_date": (
                    date(2016, 1, 1) + timedelta(rng.randrange(200))
                    if index % 97
                    else None
                ),
                "text": (
                    EDGE_CASE_TEXTS[index]
                    if index < len(EDGE_CASE_TEXTS)
                    else _make_text(rng, stars, rng.randint(3, 30))
                ),
                **{
                    vote: rng.choice([0, 0, 0, 0, 1, 2, 31, -1, None])
                    for vote in ("cool", "useful", "funny")
                },
            }
        )
    return reviews


def _make_user(rng: random.Random, index: int) -> dict:
    return {
        "user_id": f"u{index}",
        "name": rng.choices(["Kim", "", None], [60, 1, 1])[0],
        "member_since": (
            date(2010, 1, 1) + timedelta(rng.randrange(2800)) if index != 3 else None
        ),
        "elite": rng.choices(
            ["['None']", "['2015']", "['2016', '2020']", ""], [30, 20, 10, 1]
        )[0],
        "friends": str(
            [f"u{rng.randrange(150)}" for _ in range(rng.randrange(5))] or ["None"]
        ),
        **{name: rng.randrange(30) for name in PROFILE_METRIC_COLUMNS},
        "average_stars": {5: math.nan, 6: None, 7: -math.inf}.get(
            index, rng.uniform(2, 5)
        ),
    }


def make_tables() -> Tables:
    """Generate deterministic tables as lists of dicts that tests can modify before writing."""
    rng = random.Random(7)
    businesses, attributes = map(
        list, zip(*(_make_business(rng, index) for index in range(300)))
    )
    train_businesses = businesses[:260]
    test_businesses = businesses[260:]
    businesses_with_tips = rng.choices(businesses, k=500)
    tips = [
        {
            "business_id": business["business_id"],
            "text": _make_text(rng, business["stars"], 6),
        }
        for business in businesses_with_tips
    ]
    checkin_slots = [
        str([f"Fri-{hour}:{rng.randint(1, 9)}" for hour in range(rng.randint(1, 6))])
        for _ in range(250)
    ]
    tables = {
        "review_train": _make_reviews(rng, train_businesses, 1800),
        "review_test": _make_reviews(rng, test_businesses, 300),
        "tips": [
            *tips,
            *tips[:9],
            {},
            {"text": "good"},
            *({"business_id": "nowhere", "text": t} for t in EDGE_CASE_TEXTS),
        ],
        "business_train": [
            business | overrides
            for business, overrides in zip(train_businesses, EDGE_CASE_BUSINESSES)
        ]
        + train_businesses[len(EDGE_CASE_BUSINESSES) :],
        "business_test": [
            *test_businesses,
            train_businesses[20]
            | {"city": "Unseen", "categories": "['New', 'Food']", "hours": None},
        ],
        "attributes_train": [
            core_attributes
            | {
                "row_id": 5000 - 3 * index,
                "attire": "casual" if core_attributes["wifi"] else "formal",
                "twin_of_hastv": core_attributes["hastv"],
                "dogsallowed": rng.choice(["True", "", None, None]),
            }
            for index, core_attributes in enumerate([attributes[0], *attributes[:260]])
        ],
        "attributes_test": [
            {"business_id": f"b{index}"} | attributes[index]
            for index in range(255, 295)
        ],
        "checkins": [
            {"business_id": f"b{60 + n}", "time_slots": time_slots}
            for n, time_slots in enumerate(EDGE_CASE_SLOTS + checkin_slots)
        ],
        "reviewers": [_make_user(rng, index) for index in range(150)],
        "csv_files": [
            {
                "file_id": index,
                "entity": entity,
                "exported_at": datetime(2017, 3, day),
                "body": body,
            }
            for index, (entity, day, body) in enumerate(CSV_FILES)
        ],
        "sentiment_lexicon": [
            {"word": word, "score": score} for word, score in LEXICON_SCORES.items()
        ],
        "stop_words": [
            {"word": word}
            for word in ("the", "and", "and", "was", "like", "don't", "t")
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    columns = TABLE_SCHEMAS[table_name] | EXTRA_COLUMNS.get(table_name, {})
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, tables: Tables, files: int = 3) -> str:
    """Write each table as a directory of Parquet files and return the data directory path."""
    for table_name, rows in tables.items():
        for index in range(files):
            add_file(data_dir, table_name, rows[index::files])
    return str(data_dir)
