import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobgauge.functions.kernels.aliases import find_labels
from jobgauge.functions.matching import alias_mentions, compile_alias
from jobgauge.vocabulary import DEFAULT_VOCABULARY, Skill, Vocabulary
from tests.tables import make_df
from tests.test_text import evaluate

STANDARD_CASES = {
    "PYTHON, python and T-SQL": ["Python", "SQL"],
    "SQL Server": ["SQL", "SQL Server"],
    "SQLServer, MySQL, NoSQL": ["MySQL", "SQL Server"],
    "postgres, pyspark, sklearn, k8s": [
        "PostgreSQL",
        "Spark",
        "scikit-learn",
        "Kubernetes",
    ],
    "PowerBI, AB testing, CICD, RESTful": [
        "Power BI",
        "A/B Testing",
        "CI/CD",
        "REST API",
    ],
    "You excel at R&D": ["R", "Excel"],
    "Amazon  Web\nServices, machine\xa0learning": ["AWS", "Machine Learning"],
    "JavaScript, GitHub, Python3, scalable, my_sql": [],
    "LLMs, stakeholders, REST APIs, A/B tests": [],
    "machine-learning": [],
    "résumé, für, R²": [],
    "filler " * 100_000 + "Docker": ["Docker"],
    "": [],
    None: [],
}

ALIASES = [
    "r",
    "SQL",
    "étoile",
    r"sql\s*depot",
    r"a/?b\s+test(ing)?",
    r"node[\-\s]?js",
    r"node[\s-]+js",
    r"c\+\+",
    r"\.net",
    "go+",
    "(the)?node",
    "test|depot",
    r"r\s+r",
]
TEXT_TOKENS = (
    "r R sql depot a / b test ing node - js c + . net g o the ÉTOILE _ ² é".split()
)
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_TOKENS, *" " * 8, "\n", "\xa0"]), max_size=14
).map("".join)


def mentions(alias: str, text: str | None) -> int:
    return len(re.findall(rf"(?i)(?<!\w)(?:{alias})(?!\w)", text or ""))


def test_default_vocabulary_matches_expected_skills(spark):
    assert evaluate(spark, DEFAULT_VOCABULARY.find_in, STANDARD_CASES) == STANDARD_CASES


def test_every_default_skill_matches_its_own_name(spark):
    matches = evaluate(
        spark, DEFAULT_VOCABULARY.find_in, dict.fromkeys(DEFAULT_VOCABULARY.names)
    )
    assert len(matches) == 59 and all(
        name in skills for name, skills in matches.items()
    )


@given(st.lists(st.none() | TEXT_STRATEGY, max_size=30))
def test_find_labels_matches_per_alias_regex_search(texts):
    batch = pa.array(texts, pa.string())
    compiled_aliases = [compile_alias(alias) for alias in ALIASES]
    labels = find_labels(
        batch, compiled_aliases, range(len(ALIASES)), ALIASES
    ).to_pylist()
    assert labels == [
        [alias for alias in ALIASES if mentions(alias, text)] for text in texts
    ]


def test_alias_mentions_match_per_alias_regex_counts(spark):
    rng = random.Random(0)
    tokens = [*TEXT_TOKENS, *" " * 16, "\n", "\xa0"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=size % 200)) for size in range(2_000)),
    ]
    hits_by_text = evaluate(
        spark, lambda text: alias_mentions(text, ALIASES), dict.fromkeys(texts)
    )
    for text in texts:
        expected = {
            alias: count for alias in ALIASES if (count := mentions(alias, text))
        }
        assert {
            ALIASES[hit.number]: hit.mentions for hit in hits_by_text[text]
        } == expected


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_find_labels_respects_arrow_slice_offset(kind):
    batch = pa.array(["sql", None, "no", "an SQL depot"], kind).slice(1)
    compiled_aliases = [compile_alias("sql"), compile_alias(r"sql\s*depot")]
    labels = find_labels(batch, compiled_aliases, [0, 1], ["plain", "depot"])
    assert labels.to_pylist() == [[], [], ["plain", "depot"]]


def test_invalid_alias_regex_raises_before_any_task_runs(spark):
    with pytest.raises(ValueError, match="sql\\("):
        Vocabulary([Skill("SQL", "Language", ["sql("])]).find_in(col("text"))


def test_vocabulary_edits_update_in_place_append_and_delete(spark):
    original = Vocabulary([Skill(name, "Old", [name.lower()]) for name in "CAB"])
    edits = [
        {"skill": "D", "category": "New", "aliases": ["d"]},
        {"skill": "A", "category": "Old", "aliases": []},
        {"skill": "C", "category": "New", "aliases": [r"c\s+lang"]},
    ]
    edited = original.edited(make_df(spark, "vocabulary_edits", edits))
    expected = [("C", "New", [r"c\s+lang"]), ("B", "Old", ["b"]), ("D", "New", ["d"])]
    assert list(edited) == expected
    assert list(Vocabulary.from_table(edited.to_table(spark))) == expected
