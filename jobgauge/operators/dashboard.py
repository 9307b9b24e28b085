"""Dashboard metrics for one or all role options, based on distinct posting counts.

All metrics derive from two aggregates, :func:`count_postings_by_tag` and :func:`posting_counts`,
so a full dashboard refresh shuffles the tags only once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    date_format,
    format_number,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from jobgauge.functions.fields import role_label
from jobgauge.operators.demand import order_by_postings_desc
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.roles import (
    filter_role,
    sum_postings_by_role_option,
    explode_role_options,
    add_role_placeholder_row,
)
from jobgauge.operators.skill_sets import (
    get_skill_count,
    densify_skill_counts,
    build_skill_count_maps,
)
from jobgauge.schemas import DOUBLE, INT, LONG, TEXT, struct

TOP_SKILL_PLACEHOLDER = "—"
DATE_LABEL_FORMAT = "MMM dd, yyyy"
MATRIX_SKILL_LIMIT = 25

BY_SKILL = ("skill",)
BY_CATEGORY = ("category",)
BY_SKILL_AND_CATEGORY = ("skill", "category")

_METRICS_SCHEMA = struct(
    panel=TEXT, name=TEXT, detail=TEXT, rank=INT, value=LONG, share=DOUBLE
)


def count_postings_by_tag(
    skills: DataFrame, postings: DataFrame, *grains: Sequence[str]
) -> DataFrame:
    """Count distinct ``postings`` per search query and ``skill``, ``category`` or both.

    ``grains`` selects the aggregation levels and defaults to all three. Columns outside a row's
    grain are null, so a null ``category`` marks a skill's count across all categories.
    """
    set_aggs, tag_arrays = [], []
    for grain in grains or (BY_SKILL, BY_CATEGORY, BY_SKILL_AND_CATEGORY):
        grain_name = "_".join(grain)
        if grain == BY_SKILL_AND_CATEGORY:
            is_complete = isnotnull("skill") & isnotnull("category")
            set_aggs.append(
                collect_set(when(is_complete, F.struct(*grain))).alias(grain_name)
            )
            tag_arrays.append(col(grain_name))
        else:
            set_aggs.append(collect_set(grain_name).alias(grain_name))
            empty_array = array().cast("array<string>")
            arrays = [
                col(name) if name == grain_name else empty_array.alias(name)
                for name in BY_SKILL_AND_CATEGORY
            ]
            tag_arrays.append(arrays_zip(*arrays))
    return (
        skills.groupBy(col("posting_id").alias("id"))
        .agg(*set_aggs)
        .join(postings.select("id", "search_query"), "id")
        .select("search_query", inline(concat(*tag_arrays)))
        .groupBy("search_query", "skill", "category")
        .agg(count("*").alias("postings"))
    )


def posting_counts(postings: DataFrame, *keys: str) -> DataFrame:
    """Count ``postings`` per search query and the given keys."""
    return postings.groupBy("search_query", *keys).agg(count("*").alias("postings"))


def skill_demand(
    reach: DataFrame, limit: int = 20, role: str | None = None
) -> DataFrame:
    """Return the top (skill, category) pairs by posting count for each role option."""
    pair_counts = sum_postings_by_role_option(
        reach.dropna(subset=BY_SKILL_AND_CATEGORY), *BY_SKILL_AND_CATEGORY, role=role
    )
    ranked = top_n_per_group(
        pair_counts, ["role"], order_by_postings_desc("skill", "category"), limit
    )
    return ranked.select("role", "rank", "skill", "category", "postings")


def count_postings_by_category(reach: DataFrame, role: str | None = None) -> DataFrame:
    """Count the postings with at least one tag in each category, per role option."""
    return sum_postings_by_role_option(
        reach.filter(isnull("skill")), "category", role=role
    )


def category_share(reach: DataFrame, role: str | None = None) -> DataFrame:
    """Return each category's posting count and ``share`` of the role option's summed counts."""
    role_total = F.sum("postings").over(Window.partitionBy("role"))
    return count_postings_by_category(reach, role).withColumn(
        "share", col("postings") / role_total
    )


def top_skill(
    postings: DataFrame, reach: DataFrame, role: str | None = None
) -> DataFrame:
    """Return each role option's distinct ``skills`` count and ``top_skill`` (a dash if none)."""
    role_counts = sum_postings_by_role_option(posting_counts(postings), role=role)
    return _with_top_skill(role_counts, reach, role)


def top_skill_names(reach: DataFrame, limit: int = MATRIX_SKILL_LIMIT) -> DataFrame:
    """Return the top skills by posting count across all roles."""
    totals = (
        _filter_skill_counts(reach)
        .groupBy("skill")
        .agg(F.sum("postings").alias("postings"))
    )
    ranked = top_n_per_group(totals, [], order_by_postings_desc("skill"), limit)
    return ranked.select("rank", "skill", "postings")


def restrict_to_top_skills(
    df: DataFrame, reach: DataFrame, limit: int = MATRIX_SKILL_LIMIT
) -> DataFrame:
    """Filter to rows whose ``skill`` is a top skill. Only ``limit`` names are broadcast."""
    skill_names = top_skill_names(reach, limit).select("skill")
    return df.join(broadcast(skill_names), "skill", "left_semi").select(*df.columns)


def role_skill_matrix(reach: DataFrame, limit: int = MATRIX_SKILL_LIMIT) -> DataFrame:
    """Return posting counts per role and top skill in long format, with missing pairs as 0."""
    dense_counts = densify_skill_counts(_matrix_cells(reach, limit), "role")
    return dense_counts.select(
        "role", role_label(col("role")).alias("role_label"), "skill", "postings"
    )


def role_skill_matrix_wide(
    reach: DataFrame, limit: int = MATRIX_SKILL_LIMIT
) -> DataFrame:
    """Pivot the matrix for a heat map: a labelled row per role, a column per skill, both sorted.

    A skill name that collides case-insensitively with another column gets trailing underscores.
    """
    count_maps = build_skill_count_maps(_matrix_cells(reach, limit), "role")
    first_row = count_maps.select("columns").first()
    column_names = ["role", "role_label"]
    skill_columns = []
    for skill in first_row["columns"] if first_row else []:
        column_name = skill
        while column_name.lower() in map(str.lower, column_names):
            column_name += "_"
        column_names.append(column_name)
        skill_columns.append(get_skill_count(lit(skill)))
    return (
        count_maps.orderBy("role")
        .select("role", role_label(col("role")), *skill_columns)
        .toDF(*column_names)
    )


def top_companies(
    postings: DataFrame, limit: int = 10, role: str | None = None
) -> DataFrame:
    """Return each role option's top companies by posting count. Names are not normalised."""
    counts = posting_counts(postings.filter(isnotnull("company")), "company")
    role_counts = sum_postings_by_role_option(counts, "company", role=role)
    ranked = top_n_per_group(
        role_counts, ["role"], order_by_postings_desc("company"), limit
    )
    return ranked.select("role", "rank", "company", "postings")


def new_postings_per_pull(postings: DataFrame, role: str | None = None) -> DataFrame:
    """Count new postings per pull and role, excluding rows with a null pull date or role."""
    keys = ["pulled_date", "search_query"]
    valid_postings = filter_role(postings, role).dropna(subset=keys)
    return valid_postings.groupBy(*keys).agg(count("*").alias("new_postings"))


def cumulative_postings(postings: DataFrame, role: str | None = None) -> DataFrame:
    """Count new postings per pull and role, with the role's running total as ``postings``."""
    running_total = F.sum("new_postings").over(
        Window.partitionBy("search_query").orderBy("pulled_date")
    )
    return new_postings_per_pull(postings, role).withColumn("postings", running_total)


def check_trend_readiness(postings: DataFrame) -> DataFrame:
    """Flag whether each role option spans more than one pull, as needed to plot its trend."""
    trend_date = when(isnotnull("search_query"), col("pulled_date"))
    role_counts = add_role_placeholder_row(
        explode_role_options(posting_counts(postings, "pulled_date"))
    )
    has_multiple_pulls = coalesce(F.min(trend_date) < F.max(trend_date), lit(False))
    return role_counts.groupBy("role").agg(has_multiple_pulls.alias("trend_ready"))


def corpus_totals(postings: DataFrame) -> DataFrame:
    """Return one row for the page header: posting count, role count and latest pull date."""
    return posting_counts(postings, "pulled_date").agg(
        coalesce(F.sum("postings"), lit(0)).alias("total_postings"),
        count_distinct("search_query").alias("role_types"),
        F.max("pulled_date").alias("last_pull"),
    )


def count_postings(postings: DataFrame) -> DataFrame:
    """Return one row with the number of postings."""
    return postings.agg(count("*").alias("postings"))


def last_pull(postings: DataFrame) -> DataFrame:
    """Return one row with the date of the latest pull that added a posting, or null."""
    return postings.agg(F.max("pulled_date").alias("last_pull"))


def compute_kpis(
    postings: DataFrame, reach: DataFrame, role: str | None = None
) -> DataFrame:
    """Compute each role option's posting, company and skill counts and its top skill.

    The posting count includes untagged postings.
    """
    company_counts = sum_postings_by_role_option(
        posting_counts(postings, "company"), "company", role=role
    )
    total_postings = coalesce(F.sum("postings"), lit(0)).alias("postings")
    return _with_top_skill(
        company_counts, reach, role, total_postings, count("company").alias("companies")
    )


def add_display_labels(metrics: DataFrame) -> DataFrame:
    """Add labels for ``postings`` (thousands separators) and ``last_pull`` (``Jan 08, 2024``)."""
    return metrics.withColumns(
        {
            "postings_label": format_number("postings", 0),
            "last_pull_label": date_format("last_pull", DATE_LABEL_FORMAT),
        }
    )


def build_dashboard_cards(postings: DataFrame, reach: DataFrame) -> DataFrame:
    """Build the header and KPI cards as one display-ready row per role option."""
    header = corpus_totals(postings).select(F.struct("*")).scalar()
    cards = compute_kpis(postings, reach).join(check_trend_readiness(postings), "role")
    metrics = cards.withColumn("header", header).select(*cards.columns, "header.*")
    return add_display_labels(metrics).select(
        *cards.columns,
        "postings_label",
        "total_postings",
        "role_types",
        "last_pull",
        "last_pull_label",
    )


def build_role_page(
    postings: DataFrame, reach: DataFrame, role: str, skill_limit: int = 20
) -> DataFrame:
    """Build the metrics for one role's page. The header and matrix are the same for every role."""

    def build_panel(title: str, df: DataFrame, **fields: Column | str) -> DataFrame:
        columns = {"panel": lit(title), "value": "postings", **fields}
        return df.select(*columns.values()).toDF(*columns).to(_METRICS_SCHEMA)

    def build_card(
        title: str, df: DataFrame, numeric_columns: Sequence[str], text_column: str
    ) -> DataFrame:
        metrics = [
            F.struct(lit(name), lit(None), col(name)) for name in numeric_columns
        ]
        metrics.append(F.struct(lit(text_column), col(text_column), lit(None)))
        metric_type = struct(name=TEXT, detail=TEXT, value=LONG)
        unpivoted = df.select(
            inline(array(*[metric.cast(metric_type) for metric in metrics]))
        )
        return build_panel(
            title, unpivoted, name="name", detail="detail", value="value"
        )

    last_pull_label = date_format("last_pull", DATE_LABEL_FORMAT)
    header = corpus_totals(postings).withColumn("last_pull_label", last_pull_label)
    trend = cumulative_postings(postings, role)
    plottable_trend = trend.filter(
        trend.agg(F.min("pulled_date") < F.max("pulled_date")).scalar()
    )
    demand = skill_demand(reach, skill_limit, role)
    companies = top_companies(postings, role=role)
    panels = [
        build_card(
            "header", header, ["total_postings", "role_types"], "last_pull_label"
        ),
        build_card(
            "kpi",
            compute_kpis(postings, reach, role),
            ["postings", "companies", "skills"],
            "top_skill",
        ),
        build_panel("skills", demand, name="skill", detail="category", rank="rank"),
        build_panel("matrix", role_skill_matrix(reach), name="role", detail="skill"),
        build_panel(
            "categories", category_share(reach, role), name="category", share="share"
        ),
        build_panel("companies", companies, name="company", rank="rank"),
        build_panel(
            "trend",
            plottable_trend,
            name="search_query",
            detail=col("pulled_date").cast("string"),
        ),
    ]
    return reduce(DataFrame.union, panels)


def _with_top_skill(
    counts: DataFrame, reach: DataFrame, role: str | None, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates``, the skill count and the top skill per role option in ``counts``."""
    skill_counts = sum_postings_by_role_option(
        _filter_skill_counts(reach), "skill", role=role
    ).toDF("role", "skill", "n")
    most_frequent = min_by(
        "skill", when(isnotnull("skill"), F.struct(-col("n"), "skill"))
    )
    top_skill_label = coalesce(most_frequent, lit(TOP_SKILL_PLACEHOLDER)).alias(
        "top_skill"
    )
    combined = add_role_placeholder_row(counts, role).unionByName(
        skill_counts, allowMissingColumns=True
    )
    return combined.groupBy("role").agg(
        *aggregates, count("skill").alias("skills"), top_skill_label
    )


def _filter_skill_counts(reach: DataFrame) -> DataFrame:
    return reach.filter(isnull("category")).drop("category")


def _matrix_cells(reach: DataFrame, limit: int) -> DataFrame:
    cells = restrict_to_top_skills(_filter_skill_counts(reach), reach, limit)
    return cells.withColumnRenamed("search_query", "role").filter(isnotnull("role"))
