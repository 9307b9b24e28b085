"""Skill associations: co-occurrence, frequent itemsets, employer profiles and learning paths."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    try_element_at,
    when,
)

from jobgauge.functions.literals import typed_literal, create_literal_df
from jobgauge.operators.demand import order_by_postings_desc
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.skew import broadcast_if_small
from jobgauge.operators.skill_sets import (
    count_skill_sets,
    sum_cooccurrence_weights,
    aggregate_by_skill,
    get_tagged_postings,
)
from jobgauge.schemas import DOUBLE, INT, LONG, TEXT, struct
from jobgauge.session import MAX_SEARCHES, collect_bounded, materialize

DAMPING_FACTOR = 0.85

# Each iteration scales the error by the damping factor squared, so this reaches machine precision.
_PAGERANK_ITERATIONS = 120


def skill_cooccurrence(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the posting count, per-skill shares and lift for each pair of co-occurring skills."""
    skill_sets = count_skill_sets(get_tagged_postings(skills, postings))
    pair_counts = sum_cooccurrence_weights(
        skill_sets, "skills", postings=col("postings")
    )

    def share_of(skill_col: str) -> Column:
        """Divide by the skill's own count: the diagonal entry, which is its row or column maximum."""
        return col("postings") / F.max("postings").over(Window.partitionBy(skill_col))

    total_postings = skill_sets.agg(F.sum("postings")).scalar()
    return pair_counts.select(
        col("a").alias("skill_a"),
        col("b").alias("skill_b"),
        "postings",
        share_of("a").alias("share_of_a"),
        share_of("b").alias("share_of_b"),
        (share_of("a") * share_of("b") * total_postings / col("postings")).alias(
            "lift"
        ),
    ).filter(col("skill_a") < col("skill_b"))


def skill_bundles(
    skills: DataFrame,
    postings: DataFrame,
    max_size: int = 4,
    min_postings: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` skills.

    Uses an Apriori-style level-wise search that extends only frequent itemsets. FP-growth has no
    size limit and would enumerate every subset of a long skill list shared by a few postings.
    """
    skill_sets = materialize(count_skill_sets(get_tagged_postings(skills, postings)))
    total_postings = skill_sets.agg(F.sum("postings")).first()[0] or 0
    min_count = max(min_postings, math.ceil(min_support * total_postings))

    candidates = _extend_itemsets(skill_sets.withColumn("chosen", array()))
    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("chosen").agg(F.sum("postings").alias("postings"))
        frequent = counts.filter(col("postings") >= min_count)
        if size < max_size:
            frequent = materialize(frequent)
            candidates = candidates.join(
                broadcast_if_small(frequent), "chosen", "left_semi"
            )
        levels.append(frequent)
    return reduce(DataFrame.union, levels).select(
        array_join("chosen", "|").alias("skills"),
        F.size("chosen").alias("size"),
        "postings",
        (col("postings") / total_postings).alias("support"),
    )


def company_skill_profiles(
    skills: DataFrame, postings: DataFrame, limit: int = 5
) -> DataFrame:
    """Each employer's most requested skills and their share of its tagged postings."""
    tagged = get_tagged_postings(
        skills, postings.filter(isnotnull("company")), "company"
    )
    counts = aggregate_by_skill(tagged, ["company"])
    share = col("postings") / col("all_postings")
    ranked = top_n_per_group(
        counts, ["company"], order_by_postings_desc("skill"), limit
    )
    return ranked.select("company", "rank", "skill", "postings", share.alias("share"))


def skill_learning_path(
    skills: DataFrame, postings: DataFrame, steps: int = 10
) -> DataFrame:
    """Greedily order each role's skills to maximise the number of fully covered postings.

    Each step makes one pass over the distinct skill sets of all roles and picks one skill per role.
    """
    tagged = get_tagged_postings(
        skills, postings.filter(isnotnull("search_query")), "search_query"
    )
    skill_sets = materialize(count_skill_sets(tagged, "search_query"))

    selected_by_role, path = defaultdict(list), []
    for step in range(1, steps + 1):
        next_skills = collect_bounded(
            _best_next_skills(skill_sets, selected_by_role), MAX_SEARCHES, "roles"
        )
        if not next_skills:
            break
        for role, skill, gain in next_skills:
            selected_by_role[role].append(skill)
            path.append((role, step, skill, gain))

    schema = struct(search_query=TEXT, step=INT, skill=TEXT, newly_covered=LONG)
    role_totals = skill_sets.groupBy("search_query").agg(
        F.sum("postings").alias("tagged")
    )
    running_total = F.sum("newly_covered").over(
        Window.partitionBy("search_query").orderBy("step")
    )
    return (
        create_literal_df(postings.sparkSession, path, schema)
        .join(role_totals, "search_query")
        .withColumn("covered", running_total)
        .withColumn("covered_share", col("covered") / col("tagged"))
        .drop("tagged")
    )


def skill_centrality(
    skills: DataFrame, postings: DataFrame, max_pairs: int = 2_001_000
) -> DataFrame:
    """Return each skill's normalised PageRank in the bipartite graph of employers and skills.

    Random walks alternate between skills and employers, so Spark marginalises out the employers in
    one pass. The resulting skill-only system has the same fixed point, and its size is independent
    of the number of employers or postings. Raises an error if more than ``max_pairs`` skill pairs
    share an employer; the default allows 2,000 skills that all co-occur.
    """
    company_skills = (
        get_tagged_postings(skills, postings.filter(isnotnull("company")), "company")
        .select("company", explode("skills").alias("skill"))
        .groupBy("company")
        .agg(sort_array(collect_set("skill")).alias("skills"))
    )
    pairs = sum_cooccurrence_weights(
        company_skills, "skills", companies=lit(1), flow=1 / F.size("skills")
    )
    scores = _solve_pagerank(collect_bounded(pairs, max_pairs, "pairs of skills"))
    schema = struct(skill=TEXT, companies=LONG, centrality=DOUBLE)
    return create_literal_df(postings.sparkSession, scores, schema)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``chosen`` with each of the sorted ``skills``, keeping only later skills as candidates."""
    exploded = itemsets.select("*", posexplode("skills").alias("place", "skill"))
    return exploded.select(
        concat("chosen", array("skill")).alias("chosen"),
        F.slice("skills", col("place") + 2, F.size("skills")).alias("skills"),
        "postings",
    )


def _best_next_skills(
    skill_sets: DataFrame, selected_by_role: dict[str, list[str]]
) -> DataFrame:
    """Pick each role's next skill by postings newly covered, breaking ties by frequency, then name."""
    selected = try_element_at(
        typed_literal(selected_by_role, "map<string,array<string>>"), "search_query"
    )
    newly_covered = when(F.size("missing") == 1, col("postings")).otherwise(0)
    sort_key = F.struct(-col("gain"), -col("postings"), "skill")
    return (
        skill_sets.withColumn(
            "missing", array_except("skills", coalesce(selected, array()))
        )
        .withColumn("skill", explode("missing"))
        .groupBy("search_query", "skill")
        .agg(F.sum(newly_covered).alias("gain"), F.sum("postings").alias("postings"))
        .groupBy("search_query")
        .agg(min_by("skill", sort_key), F.max("gain"))
    )


def _solve_pagerank(
    pairs: list[tuple[str, str, int, float]],
) -> list[tuple[str, int, float]]:
    """Iteratively compute skill PageRank from the flow through employers between each skill pair."""
    if not pairs:
        return []
    pairs = sorted(pairs)
    degrees = {a: companies for a, b, companies, _ in pairs if a == b}
    skill_index = {skill: i for i, skill in enumerate(degrees)}
    edges = [(skill_index[a], skill_index[b], flow) for a, b, _, flow in pairs]
    edges += [(b, a, flow) for a, b, flow in edges if a != b]
    source, target, flow = map(np.array, zip(*edges))

    # Teleport mass per skill: its own, plus its share of its employers' teleport mass.
    teleport = 1 + DAMPING_FACTOR * flow[source == target]
    transition_weights = (
        DAMPING_FACTOR**2 * flow / np.array(list(degrees.values()))[source]
    )
    scores = teleport
    for _ in range(_PAGERANK_ITERATIONS):
        scores = teleport + np.bincount(target, transition_weights * scores[source])
    return list(zip(degrees, degrees.values(), (scores / scores.sum()).tolist()))
