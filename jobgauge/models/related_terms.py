"""Find terms used in similar contexts to known skills, as candidates for new aliases or skills.

Each word is represented by its positive pointwise mutual information (PPMI) with its context
words. This is the matrix that skip-gram embeddings factorise (Levy and Goldberg, "Neural word
embedding as implicit matrix factorization", 2014). Storing it as a table needs only counts and
joins, so results are reproducible and the model does not have to fit on one machine.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_element_at,
)

from jobgauge.functions.kernels.aliases import merge_aliases
from jobgauge.functions.kernels.words import count_cooccurrences
from jobgauge.functions.literals import typed_literal
from jobgauge.functions.matching import compile_alias
from jobgauge.functions.text import aggregate_batch_counts
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.skew import salted_join
from jobgauge.operators.tagging import best_description
from jobgauge.session import materialize
from jobgauge.vocabulary import Vocabulary

CONTEXT_WINDOW = 2


def find_related_skill_terms(
    postings: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 5,
    min_occurrences: int = 5,
) -> DataFrame:
    """Return the most similar out-of-vocabulary terms for each sufficiently frequent skill.

    ``similarity`` is cosine similarity. A few common tool names are similar to every skill and
    would dominate the rankings, so ``score`` subtracts half of a term's mean similarity to all
    skills. Words with fewer than roughly ``min_occurrences`` occurrences are ignored.
    """
    placeholders = {f"_skill{i}_": name for i, name in enumerate(vocabulary.names)}
    skill = try_element_at(typed_literal(placeholders, "map<string,string>"), "word")
    counts = _count_word_contexts(postings, vocabulary, list(placeholders))
    vectors = _build_word_vectors(
        counts, min_contexts=min_occurrences * 2 * CONTEXT_WINDOW
    )

    skills_by_context = (
        vectors.filter(col("word").startswith("_skill") & skill.isNotNull())
        .groupBy("context")
        .agg(collect_list(struct(skill.alias("skill"), "weight")).alias("skills"))
    )
    terms = vectors.filter(col("word").rlike(r"^\p{L}.."))
    similarities = (
        salted_join(terms, skills_by_context, ["context"])
        .withColumn("known", explode("skills"))
        .groupBy("known.skill", col("word").alias("term"))
        .agg(F.sum(col("weight") * col("known.weight")).alias("similarity"))
    )
    mean_similarity = F.sum("similarity").over(Window.partitionBy("term")) / len(
        placeholders
    )
    scored = similarities.withColumn("score", col("similarity") - mean_similarity / 2)
    ranked = top_n_per_group(scored, ["skill"], [desc("score"), "term"], limit)
    return ranked.select("skill", "rank", "term", "score", "similarity")


def _count_word_contexts(
    postings: DataFrame, vocabulary: Vocabulary, placeholders: list[str]
) -> DataFrame:
    """Count ``word`` and ``context`` pairs as ``times``, treating a skill's aliases as one word.

    Contexts are directional: they record which side the neighbouring word is on. Similarity then
    reflects whether words are interchangeable, not just whether they occur in the same sentences.
    """
    replacements = {
        compile_alias(alias): placeholder
        for skill, placeholder in zip(vocabulary, placeholders)
        for alias in skill.aliases
    }

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        return count_cooccurrences(merge_aliases(texts, replacements), CONTEXT_WINDOW)

    def build_pair(word_col: str, direction: str, context_col: str) -> Column:
        return struct(
            col(word_col).alias("word"),
            concat(lit(direction), context_col).alias("context"),
        )

    pairs = aggregate_batch_counts(
        best_description(postings), count_batch, ["earlier", "later"], ["times"]
    )
    directed_pairs = array(
        build_pair("earlier", ">", "later"), build_pair("later", "<", "earlier")
    )
    return materialize(pairs).select(inline(directed_pairs), "times")


def _build_word_vectors(counts: DataFrame, min_contexts: int) -> DataFrame:
    """Return L2-normalised PPMI vectors for frequent words, with one ``weight`` per ``context``."""
    with_totals = counts
    for key in ("word", "context"):
        totals = counts.groupBy(key).agg(F.sum("times").alias(f"{key}_total"))
        with_totals = salted_join(
            with_totals, totals.filter(col(f"{key}_total") >= min_contexts), [key]
        )

    context_probability = col("context_total") / counts.agg(F.sum("times")).scalar()
    pmi = log(col("times") / col("word_total") / context_probability)
    ppmi = materialize(
        with_totals.select("word", "context", pmi.alias("weight")).filter(
            col("weight") > 0
        )
    )
    norms = ppmi.groupBy("word").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    return salted_join(ppmi, norms, ["word"]).select(
        "word", "context", (col("weight") / col("length")).alias("weight")
    )
