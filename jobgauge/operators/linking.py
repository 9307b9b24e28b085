"""Entity resolution for reposted vacancies and company name variants.

Records that share a key are linked to a single representative rather than pairwise, so a key with
``n`` records produces ``n`` edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    overlay,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from jobgauge.functions.fields import company_stem
from jobgauge.operators.components import connected_components
from jobgauge.operators.skew import find_hot_keys, is_hot_key, salted_join
from jobgauge.session import materialize

# Postings that match on any of these composite keys are treated as the same vacancy.
REPOST_KEYS = (("redirect_url", "location"), ("company", "title", "description"))

# Minimum stem length for fuzzy matching. Shorter names one edit apart are often different employers.
MIN_TYPO_STEM = 10

_DIGEST_CHARS = 64


def repost_groups(postings: DataFrame) -> DataFrame:
    """Return each posting's repost group: its minimum id, size and earliest pull date."""
    digests = array(*[_hash_columns(columns) for columns in REPOST_KEYS])
    hashed = materialize(postings.select("id", "pulled_date", digests.alias("digests")))
    match_keys = hashed.select(
        col("id").alias("a"), explode("digests").alias("digest")
    ).dropna()
    components = connected_components(_link_to_min_id(match_keys)).toDF(
        "id", "component"
    )
    groups = (
        components.join(hashed, "id")
        .groupBy("component")
        .agg(
            F.min("id").alias("group_id"),
            count("*").alias("group_size"),
            F.min("pulled_date").alias("first_pulled"),
        )
    )
    return hashed.join(
        salted_join(components, groups, ["component"]), "id", "left"
    ).select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("first_pulled", "pulled_date").alias("first_pulled"),
    )


def group_company_names(postings: DataFrame) -> DataFrame:
    """Map each company name to its ``canonical`` form, the employer's most frequent spelling."""
    counts = postings.groupBy("company").agg(count("*").alias("postings"))
    names = materialize(
        counts.withColumn("stem", company_stem(col("company")))
    ).dropna()
    long_stems = (
        names.select("stem").filter(F.length("stem") >= MIN_TYPO_STEM).distinct()
    )
    components = connected_components(_link_within_one_edit(long_stems)).toDF(
        "stem", "component"
    )
    keyed_names = names.withColumn("stem", _compact_key(col("stem")))
    employers = salted_join(keyed_names, components, ["stem"], "left").select(
        "company", "postings", coalesce("component", "stem").alias("employer")
    )
    groups = employers.groupBy("employer").agg(
        min_by("company", struct(-col("postings"), "company")).alias("canonical"),
        F.sum("postings").alias("group_postings"),
    )
    return salted_join(employers, groups, ["employer"]).select(
        "company", "canonical", "postings", "group_postings"
    )


def _hash_columns(columns: tuple[str, ...]) -> Column:
    """Hash the columns into a SHA-256 shuffle key, or null if any value is null or empty."""
    length_prefixed = [
        when(col(name) != "", concat(octet_length(name), lit(":"), name))
        for name in columns
    ]
    return unhex(sha2(concat(*length_prefixed), 256))


def _link_to_min_id(match_keys: DataFrame) -> DataFrame:
    """Link each posting ``a`` to the smallest id ``b`` with the same ``digest``.

    Digests are incompressible and mostly unique, so a window is used to shuffle them only once.
    Hot digests would skew that shuffle, so they use a broadcast join with one row per digest.
    """
    is_hot = is_hot_key(find_hot_keys(match_keys, ["digest"]), ["digest"])
    non_hot_edges = match_keys.filter(~is_hot).withColumn(
        "b", F.min("a").over(Window.partitionBy("digest"))
    )
    hot_rows = match_keys.filter(is_hot)
    min_ids = hot_rows.groupBy("digest").agg(F.min("a").alias("b"))
    return non_hot_edges.unionByName(hot_rows.join(broadcast(min_ids), "digest"))


def _compact_key(text: Column) -> Column:
    """Return the shorter of the text and its SHA-256, bounding the key size for very long names."""
    return when(octet_length(text) < _DIGEST_CHARS, text).otherwise(sha2(text, 256))


def _link_within_one_edit(stems: DataFrame) -> DataFrame:
    """Build edges between compact keys that connect all stems within an edit distance of 1.

    Each stem is blocked on itself and on each of its single-character deletions (``remainder``).
    Stems with the same remainder and deletion position (``gap``) differ by one substitution. A stem
    equal to the remainder is one deletion away from every other stem in the block. Block size is
    bounded by the remainder's length times the alphabet size.
    """
    deletion_pos = col("gap")
    length = F.length("stem")
    variants = (
        stems.select(
            "stem", _compact_key(col("stem")).alias("a"), length.alias("length")
        )
        .withColumn("gap", explode(sequence(lit(1), length + 1)))
        .withColumn("remainder", overlay("stem", lit(""), deletion_pos, 1))
        .select("a", "gap", "length", _compact_key(col("remainder")).alias("remainder"))
    )
    block_window = Window.partitionBy("remainder")
    deletion_match = F.max(when(deletion_pos > col("length"), col("a"))).over(
        block_window
    )
    substitution_match = F.min("a").over(block_window.orderBy("gap").rangeBetween(0, 0))
    return variants.select("a", coalesce(deletion_match, substitution_match).alias("b"))
