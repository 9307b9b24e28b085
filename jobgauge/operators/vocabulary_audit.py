"""Audits for maintaining the vocabulary: alias matches, missed skills and candidate terms."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    xxhash64,
)

from jobgauge.functions.fields import page_text_or_snippet
from jobgauge.functions.kernels.words import count_neighbours
from jobgauge.functions.literals import typed_literal, create_literal_df
from jobgauge.functions.matching import alias_mentions, whole_word_pattern
from jobgauge.functions.text import aggregate_batch_counts
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.skew import broadcast_if_small
from jobgauge.operators.skill_sets import collect_skill_sets, get_tagged_postings
from jobgauge.operators.tagging import best_description
from jobgauge.schemas import LONG, TEXT, struct
from jobgauge.session import materialize
from jobgauge.vocabulary import Vocabulary

MIN_TERM_CHARS = 3


def enrichment_skill_gain(
    skills: DataFrame, postings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count each skill's matches in the snippet, the page or both, among postings with both texts.

    ``missed_by_tags`` counts tagged postings whose page mentions the skill but whose stored tags
    do not include it.
    """
    matches = postings.dropna(subset=["description", "full_description"]).select(
        "id",
        vocabulary.find_in(col("description")).alias("snippet"),
        vocabulary.find_in(col("full_description")).alias("page"),
    )
    in_snippet, in_page, in_tags = (
        array_contains(name, col("skill")) for name in ("snippet", "page", "skills")
    )
    counts = (
        matches.join(collect_skill_sets(skills), "id", "left")
        .withColumn("skill", explode(array_union("snippet", "page")))
        .groupBy("skill")
        .agg(
            count_if(in_snippet & ~in_page).alias("snippet_only"),
            count_if(in_page & ~in_snippet).alias("page_only"),
            count_if(in_snippet & in_page).alias("in_both"),
            count_if(in_page & ~in_tags).alias("missed_by_tags"),
        )
    )
    all_skills = vocabulary.to_table(postings.sparkSession).select("skill")
    return all_skills.join(counts, "skill", "left").fillna(0)


def alias_hit_audit(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each alias's postings, mentions, and postings where it is its skill's only match."""
    aliases = [(skill.name, alias) for skill in vocabulary for alias in skill.aliases]
    skill_indices = [
        index for index, skill in enumerate(vocabulary) for _ in skill.aliases
    ]
    alias_to_skill = typed_literal(skill_indices, "array<int>")

    skill_index = alias_to_skill[col("hit.number")]
    same_skill_hits = F.filter(
        "hits", lambda other: alias_to_skill[other["number"]] == skill_index
    )
    counts = (
        postings.select(
            alias_mentions(
                page_text_or_snippet(), [alias for _, alias in aliases]
            ).alias("hits")
        )
        .withColumn("hit", explode("hits"))
        .groupBy("hit.number")
        .agg(
            count("*").alias("postings"),
            F.sum("hit.mentions").alias("mentions"),
            count_if(F.size(same_skill_hits) == 1).alias("sole_postings"),
        )
    )
    all_aliases = create_literal_df(
        postings.sparkSession,
        [(index, *entry) for index, entry in enumerate(aliases)],
        struct(number=LONG, skill=TEXT, alias=TEXT),
    )
    return all_aliases.join(counts, "number", "left").drop("number").fillna(0)


def candidate_skill_terms(
    postings: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 100,
    reach: int = 2,
    min_near_postings: int = 5,
) -> DataFrame:
    """Rank words by their rate of occurring within ``reach`` words of a one-word skill alias."""
    alias_pattern = whole_word_pattern(
        [alias for skill in vocabulary for alias in skill.aliases]
    )
    count_fn = partial(count_neighbours, anchor_pattern=alias_pattern, reach=reach)
    scored = (
        aggregate_batch_counts(
            best_description(postings), count_fn, ["word"], ["texts", "near_texts"]
        )
        .toDF("term", "postings", "near_postings")
        .filter(length("term") >= MIN_TERM_CHARS)
        .filter(col("near_postings") >= min_near_postings)
        .withColumn("score", col("near_postings") / col("postings"))
    )
    ranked = top_n_per_group(
        scored, [], [desc("score"), desc("near_postings"), "term"], limit
    )
    return ranked.select("term", "rank", "postings", "near_postings", "score")


def tag_review_sample(
    skills: DataFrame, postings: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``size`` postings per skill, with their text, for manual review.

    Sampling uses a hash of seed, skill and id, so it is deterministic across row orders and
    retries. Texts are looked up only for the sampled postings.
    """
    tags = get_tagged_postings(skills, postings).select(
        "id", explode("skills").alias("skill")
    )
    populations = tags.groupBy("skill").agg(count("*").alias("population"))
    sample_order = [xxhash64(lit(seed), "skill", "id"), "id"]
    sampled = materialize(
        top_n_per_group(tags, ["skill"], sample_order, size).join(populations, "skill")
    )
    return postings.join(broadcast_if_small(sampled), "id").select(
        "skill",
        col("id").alias("posting_id"),
        "population",
        page_text_or_snippet().alias("text"),
    )
