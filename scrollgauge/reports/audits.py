"""Data quality audits for each pipeline stage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from scrollgauge.functions.codes import (
    binary_label,
    gender_ternary,
    ordinal_label,
    tier_of_label,
)
from scrollgauge.functions.numbers import sum_or_zero
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.enrichment import COPIES_COLUMN, weighted_enrichment
from scrollgauge.operators.features import BINARY
from scrollgauge.operators.joins import look_up
from scrollgauge.operators.reshape import (
    aggregate_each,
    explode_rows,
    union_with_source,
    union_all,
)
from scrollgauge.operators.splits import TEST, TRAIN, split_by_user
from scrollgauge.schema import SCORE, TIER

# Maps each alias in the range profile to its source column.
PROFILED_COLUMNS = {
    "age": "age",
    "sleep": "sleep_hours_per_night",
    "bmi": "body_mass_index",
}


def range_profile(
    silver: DataFrame, columns: Mapping[str, str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return one row with the minimum and maximum of each column."""
    min_max_aggs = []
    for name, column in columns.items():
        min_max_aggs += [
            F.min(column).alias(f"min_{name}"),
            F.max(column).alias(f"max_{name}"),
        ]
    return silver.agg(*min_max_aggs)


def score_stats(summaries: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and mean engagement score."""
    return summaries.agg(
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        avg(SCORE).alias("avg_score"),
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Report each column's position, type, nullability and null count in a single pass."""

    def describe_column(name: str) -> Column:
        field = df.schema[name]
        return struct(
            lit(df.columns.index(name) + 1).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.nullable).alias("nullable"),
            (count("*") - count(f"`{name}`")).alias("null_rows"),
        )

    return aggregate_each(df, df.columns, describe_column, "column_name")


def cleaning_audit(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, rejected, kept, and kept-but-normalized values for each cleaned column."""

    def count_outcomes(column: str) -> Column:
        raw = col(column)
        clean = col(f"clean_{column}")
        normalized_count = (
            count_if(raw != clean) if column in rules.categories else lit(0)
        )
        return struct(
            (count("*") - count(raw)).alias("missing_rows"),
            (count(raw) - count(clean)).alias("rejected_rows"),
            count(clean).alias("kept_rows"),
            normalized_count.cast("bigint").alias("respelled_rows"),
        )

    raw_and_clean = bronze.withColumns(
        {f"clean_{name}": rules.cleaned(name) for name in rules.columns}
    )
    return aggregate_each(raw_and_clean, rules.columns, count_outcomes, "column_name")


def raw_spelling_audit(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """List each distinct raw flag and category value with its row count and cleaned value.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    string_columns = [
        col(column).cast("string").alias(column) for column in rules.attributes
    ]
    value_counts = (
        bronze.unpivot([], string_columns, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
    name = col("column_name")
    raw = col("raw_value")
    clean_exprs = (
        when(name == c, rules.cleaned(c, raw).cast("string")) for c in rules.attributes
    )
    return value_counts.select(
        name, raw, coalesce(*clean_exprs).alias("cleaned_value"), "row_count"
    )


def class_counts(tiered: DataFrame) -> DataFrame:
    """Count rows per tier before and after enrichment, and per binary target class."""
    tier = col(TIER)
    unit_weight = lit(1).alias(COPIES_COLUMN)
    datasets = {
        "segmentation": tiered.select(tier.alias("class_value"), unit_weight),
        "enriched": weighted_enrichment(tiered, tiered).select(
            tier.alias("class_value"), COPIES_COLUMN
        ),
        "target": tiered.select(
            binary_label(tier).cast("string").alias("class_value"), unit_weight
        ),
    }
    by_class = union_with_source(datasets, "dataset").groupBy("dataset", "class_value")
    return by_class.agg(F.sum(COPIES_COLUMN).alias("row_count"))


def encoding_audit(tiered: DataFrame) -> DataFrame:
    """List the three-class model's tier and gender encodings with their enriched row counts."""
    encoders = {TIER: ordinal_label, "gender": gender_ternary}
    encoded = explode_rows(
        {
            "column_name": column,
            "source_value": col(column),
            "code": encode(col(column)),
        }
        for column, encode in encoders.items()
    )
    return (
        weighted_enrichment(tiered, tiered)
        .select(encoded, COPIES_COLUMN)
        .groupBy("column_name", "source_value", "code")
        .agg(F.sum(COPIES_COLUMN).alias("row_count"))
    )


def layer_row_counts(bronze: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count rows, distinct users and null user ids at each stage from bronze to the splits.

    ``summaries`` must include ``record_count``, the number of silver rows per summary. Enrichment
    self-joins each account's summaries, so its row count is derived without running the join.
    """
    has_user_id = col("user_id").isNotNull()
    row_count = count("*")
    split_or_skipped = when(BINARY.is_complete(), col("split")).otherwise("skipped")
    bronze_counts = bronze.groupBy("user_id").agg(row_count.alias("bronze"))
    downstream_counts = (
        split_by_user(BINARY.derive(summaries))
        .withColumn("fate", split_or_skipped)
        .groupBy("user_id")
        .agg(
            F.sum("record_count").alias("silver"),
            row_count.alias("summary"),
            when(has_user_id, row_count * row_count)
            .otherwise(row_count)
            .alias("enriched"),
            *(
                count_if(col("fate") == stage).alias(stage)
                for stage in ("skipped", TRAIN, TEST)
            ),
        )
    )

    def summarize_stage(stage: str) -> Column:
        return struct(
            sum_or_zero(stage).alias("row_count"),
            count_if(has_user_id & (col(stage) > 0)).alias("distinct_users"),
            sum_or_zero(when(~has_user_id, col(stage))).alias("null_user_rows"),
        )

    return union_all(
        aggregate_each(
            per_user, per_user.drop("user_id").columns, summarize_stage, "stage"
        )
        for per_user in (bronze_counts, downstream_counts)
    )


def user_grain_conflicts(tiered: DataFrame) -> DataFrame:
    """Return distinct attribute counts and the highest tier for users with multiple summaries.

    ``tiered`` must include ``record_count``. Null counts as a distinct value.
    """
    identified = tiered.filter(col("user_id").isNotNull())
    multi_summary_users = identified.groupBy("user_id").count().filter(col("count") > 1)
    attributes = {
        "countries": "country",
        "ages": "age",
        "genders": "gender",
        "tiers": TIER,
    }
    return (
        look_up(identified, multi_summary_users, ["user_id"], weight="count")
        .groupBy("user_id")
        .agg(
            count("*").alias("summaries"),
            F.sum("record_count").alias("record_count"),
            *(
                count_distinct(struct(column)).alias(name)
                for name, column in attributes.items()
            ),
            tier_of_label(F.max(ordinal_label(col(TIER)))).alias("highest_tier"),
        )
    )
