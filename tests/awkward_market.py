"""Generator for a small job market dataset that covers edge cases.

All rows are synthetic, including the malformed JSON and HTML. Every nullable column contains some
nulls, rows are duplicated, and keys are skewed: one advert, URL, posting and batch each account for
about a third of their table.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from jobgauge import schemas

VOCABULARY = [
    ("SQL", "Language", ["sql"]),
    ("R", "Language", ["r"]),
    ("Go", "Language", ["go", "golang", "go"]),
    ("SQL Depot", "Database", [r"sql\s*depot"]),
    ("Étoile", "Cloud", ["étoile", "etoile"]),
    ("dbt", "Tools", ["dbt"]),
    ("A/B", "Statistics", [r"a/?b\s+test(ing)?"]),
    ("Node.js", "Tools", [r"node[\-\s]?js", "(the)?nodes?"]),
    ("role", "Tools", ["rolekit"]),
    ("Unused", "Tools", ["neverseen"]),
    ("Bare", "Tools", []),
]
PHRASES = (
    "SQL|sql\xa0depot|SQLDepot|NoSQL|R&D|r r|R²|résumé|GO|golang|ÉTOILE|etoile,|(dbt)|dbt_core"
    "|AB testing|a/b\ntest|node-js|NodeJS|nodes|rolekit|pipekit|team|friendly|data|work|🚀|and|with"
).split("|")
ROLES = [
    *["entry level data analyst"] * 4,
    "Junior Data Analyst",
    "All roles",
    " JUNIOR bi/etl  3d\xa0",
    "",
    None,
]
COMPANIES = [
    *["Harborlight Labs"] * 5,
    "harborlight  labs, Inc.",
    "Harborlight Lab",
    "Harborlight Lob LLC",
    "Harborlite Labs",
    "Birch Co A",
    "Birch Co B",
    "Birch Co",
    "Acme Inc Ltd",
    "Inc",
    "Ünal 🚀 Works",
    "Ünal  Works",
    "., ",
    "",
    None,
]
LOCATIONS = [
    "Ash, North",
    " ash,\xa0NORTH ",
    "A, B, South",
    "Remote",
    "Elm,",
    ",",
    " ",
    "",
    None,
]
TITLES = [
    "Analyst",
    "Sr. <b>BI</b>\tAnalyst",
    "Leadership",
    "LEAD, 10+ years",
    "SrX",
    "<i>",
    None,
]
SALARIES = [*range(30_000, 90_000, 5_000), 45_000.5, 10_000, 500_000, 9_999.99, 0, None]
DATE_STRINGS = [
    "2024-01-03T09:00:00Z",
    "2024-02-29",
    "2023-02-29",
    "2024-1-3",
    " 2024-01-03",
    "2024-01-03\n",
    "0000-01-01",
    "soon",
    "",
    None,
]
STATUSES = [*[200] * 9, 302, 399, 400, 599, 600, None]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '{"results": null}',
    '{"results": {}}',
    '{"results": []}',
    '{"results": [1]}',
    '{"results": [{"id": 1}, null]}',
    '{"results": [{"id": 1}',
    '{"results": [{"id": 1}]} trailing',
]
FIRST_PULL = date(2024, 12, 30)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every table in a data folder, deterministically for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(hot_key, other_key):
        return hot_key if rng.random() < 1 / 3 else other_key

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices(PHRASES, k=rng.randint(0, max_words)))

    def random_url() -> str:
        templates = ["https://jobs.example/{}"] * 4 + [
            "HTTP://Jobs.Example:80/{}",
            "jobs.example/{}",
        ]
        return skewed_choice(
            "https://careers.example?all",
            choice([*templates, ""]).format(choice(range(12))),
        )

    def make_advert(source_id, pulled_date) -> dict:
        return {
            "source_id": source_id,
            "title": choice(TITLES),
            "company": choice(COMPANIES),
            "location": choice(LOCATIONS),
            "description": choice([random_text(5), random_text(5), "work", "", None]),
            "redirect_url": choice([random_url(), random_url(), None]),
            "salary_min": choice(SALARIES),
            "salary_max": choice(SALARIES),
            "category": choice(["IT", None]),
            "posted_date": choice(DATE_STRINGS),
            "pulled_date": pulled_date,
            "search_query": choice(ROLES),
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [choice(rows)] * 15
        return rng.sample(rows, len(rows))

    def random_stored_date() -> date | None:
        return choice(
            [None, *[date(2024, 12, 23) - timedelta(14 * choice(range(14)))] * 9]
        )

    def random_feed_date() -> date:
        return FIRST_PULL + timedelta(choice([0, 2, 7, 14, 28, 29, 43, 49, 70]))

    postings = [
        {
            **make_advert(f"s{i}", random_stored_date()),
            "id": 3 * i - 6,
            "full_description": choice(
                [random_text(12), random_text(12), "", None, None, None]
            ),
        }
        for i in range(150)
    ]
    posting_ids = [row["id"] for row in postings]
    # Orphan IDs fall between the stored IDs, just above them, and at the 64-bit maximum.
    orphan_ids = [1, posting_ids[-1] + 1, posting_ids[-1] + 2, 2**63 - 1, None]

    def make_tag(posting_id) -> dict:
        skill, category, _ = choice(
            [*VOCABULARY[:9], ("Retired", "Tools", []), (None, "Cloud", [])]
        )
        return {
            "posting_id": posting_id,
            "skill": skill,
            "category": choice([*[category] * 8, "Other", None]),
            "extracted_date": random_stored_date(),
        }

    def make_sighting(index: int) -> dict:
        source_id = skewed_choice(
            "s170", choice([f"s{choice(range(120, 180))}"] * 8 + ["None", "", None])
        )
        row = {
            "sighting_id": 7 * index - 20,
            **make_advert(source_id, random_feed_date()),
        }
        common_values = {
            "title": "Analyst",
            "salary_min": None,
            "salary_max": 5e4,
            "description": "SQL",
        }
        return row | common_values if rng.random() < 0.5 else row

    def make_search_result() -> dict:
        flat = make_advert(
            choice([f"s{choice(range(110, 200))}"] * 8 + [12, "12", None]), None
        )
        nested = {
            **flat,
            "id": flat["source_id"],
            "company": choice([{"display_name": flat["company"]}] * 4 + [{}, None]),
            "location": {"display_name": flat["location"], "area": ["x"]},
            "category": {"label": flat["category"]},
            "salary_min": choice([flat["salary_min"]] * 4 + ["45000", "NaN", True]),
            "created": flat["posted_date"],
        }
        return {name: value for name, value in nested.items() if rng.random() < 0.9}

    def make_response(response_id: int, body: str | None) -> dict:
        query_ord = choice(range(3))
        return {
            "response_id": response_id,
            "pulled_date": FIRST_PULL + timedelta(choice([0, 7, 9, 21])),
            "query_ord": query_ord,
            "search_query": ROLES[3 + query_ord],
            "status": choice(STATUSES),
            "body": body,
        }

    def random_html() -> str | None:
        padded = (
            f"<p>{random_text(4)}</p><SCRIPT a>dbt\n</script>\N{EM SPACE}{'é' * 200}<b"
        )
        too_short = [f"<p>{'🚀' * 199}</p>", "<style>sql</style>", "", None]
        return choice(
            [
                padded,
                padded,
                padded,
                f" {'🚀' * 200} ",
                choice(too_short),
                choice(too_short),
            ]
        )

    valid_bodies = [
        json.dumps({"results": [make_search_result() for _ in range(choice(range(9)))]})
        for _ in range(50)
    ]
    bodies = [*valid_bodies, *MALFORMED_BODIES]
    snapshots = [
        {
            "fetch_id": i * 40_000,
            "url": random_url(),
            "fetched_at": datetime.combine(
                random_feed_date(), choice([time.min, time.max])
            ),
            "status": choice(STATUSES),
            "html": random_html(),
        }
        for i in range(120)
    ]
    updates = [
        {
            "update_id": i,
            "posting_id": skewed_choice(
                posting_ids[5], choice(posting_ids[:30] + orphan_ids)
            ),
            "full_description": choice([random_text(3), "", None]),
        }
        for i in range(60)
    ]
    return {
        "job_postings": postings,
        "legacy_postings": [
            {name: row[name] for name in schemas.LEGACY_POSTINGS.names}
            | {"pulled_date": date_string}
            for row, date_string in zip(postings, DATE_STRINGS * 2)
        ],
        "job_skills": with_duplicates(
            [
                make_tag(
                    skewed_choice(
                        posting_ids[7], choice(posting_ids[:110] + orphan_ids)
                    )
                )
                for _ in range(600)
            ]
        ),
        "skill_batches": with_duplicates(
            [
                {
                    "batch_id": skewed_choice(4, choice(range(30))),
                    **make_tag(choice(posting_ids)),
                }
                for _ in range(150)
            ]
            + [
                {"batch_id": 10 + i, **make_tag(orphan_id)}
                for i, orphan_id in enumerate(orphan_ids)
            ]
        ),
        "sightings": with_duplicates([make_sighting(i) for i in range(400)]),
        "search_responses": with_duplicates(
            [make_response(*entry) for entry in enumerate(bodies)]
        ),
        "page_snapshots": with_duplicates(snapshots),
        "description_updates": with_duplicates(updates),
        "skill_vocabulary": [
            {"skill": skill, "ord": i // 2, "category": category, "aliases": aliases}
            for i, (skill, category, aliases) in enumerate(VOCABULARY)
        ],
        "vocabulary_edits": [
            {"skill": "Go", "category": "Language", "aliases": ["golang"]},
            {"skill": "dbt", "category": "Database", "aliases": ["dbt"]},
            {"skill": "R", "category": "Language", "aliases": []},
            {"skill": "Pipekit", "category": "Tools", "aliases": [r"pipe\s?kit"]},
        ],
        "excluded_keywords": [
            {"keyword": keyword}
            for keyword in ["Sr.", "lead", "LEAD", "10+ years", "", "<b>"]
        ],
    }
