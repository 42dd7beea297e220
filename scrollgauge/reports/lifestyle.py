"""High-risk rate per attribute value, among the users who ever reported that value.

A naive distinct user count over eleven attributes shuffles eleven rows per record. Instead, each
frequent value is assigned a bit, and a user's records are aggregated into one bitmask per attribute
before the shuffle. Rare values fall back to a regular distinct count, so every count is exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    getbit,
    isnull,
    lit,
    row_number,
    when,
)

from scrollgauge.functions.codes import is_high
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.joins import look_up
from scrollgauge.reports.audits import raw_spelling_audit
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

# Bits 1 to 62 encode an attribute's most frequent values, bit 63 null, and bit 0 all other values.
MAX_COMMON_VALUES = 62
_NULL_BIT = 63

_Vocabulary = Mapping[str, Sequence[str]]
_COUNTS = ("total_users", "high_risk_users")


def lifestyle_risk_profile(
    records: DataFrame, tiered: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return user counts and the high-risk rate for each cleaned flag and category value.

    ``records`` may be raw or already cleaned. A user is high risk if any of their summaries is.
    """
    records = records.filter(col("user_id").isNotNull())
    user_risk = tiered.groupBy("user_id").agg(bool_or(is_high()).alias("high"))
    cleaned = records.select(
        "user_id",
        *(rules.cleaned(name).cast("string").alias(name) for name in rules.attributes)
    )

    vocab = _get_most_frequent_values(records, rules)
    counts = _count_common(cleaned, user_risk, vocab)
    capped_vocab = {
        name: values
        for name, values in vocab.items()
        if len(values) == MAX_COMMON_VALUES
    }
    if capped_vocab:
        counts = counts.unionByName(_count_rare(cleaned, user_risk, capped_vocab))
    return counts.withColumn("high_rate", col("high_risk_users") / col("total_users"))


def _get_most_frequent_values(records: DataFrame, rules: CleaningRules) -> _Vocabulary:
    sort_order = isnull("cleaned_value"), desc("rows"), "cleaned_value"
    ranked = (
        raw_spelling_audit(records, rules)
        .groupBy("column_name", "cleaned_value")
        .agg(F.sum("row_count").alias("rows"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("column_name").orderBy(*sort_order)),
        )
    )
    vocab = {name: [] for name in rules.attributes}
    for row in sorted(
        ranked.filter(col("rank") <= MAX_COMMON_VALUES).collect(), key=lambda r: r.rank
    ):
        if row.cleaned_value is not None:
            vocab[row.column_name].append(row.cleaned_value)
    return vocab


def _bit_position(column: str, values: Sequence[str]) -> Column:
    position = array_position(lit(list(values)).cast("array<string>"), col(column))
    return coalesce(position, lit(_NULL_BIT)).cast("int")


def _count_users_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("total_users"), count_if("high").alias("high_risk_users")
    )


def _count_common(
    cleaned: DataFrame, user_risk: DataFrame, vocab: _Vocabulary
) -> DataFrame:
    one = lit(1).cast("bigint")
    mask_aggs = (
        bit_or(call_function("shiftleft", one, _bit_position(name, values))).alias(name)
        for name, values in vocab.items()
    )
    per_user = cleaned.groupBy("user_id").agg(*mask_aggs).join(user_risk, "user_id")
    user_masks = per_user.unpivot("high", list(vocab), "column_name", "mask")
    bit_lookup = create_df(
        cleaned.sparkSession,
        [
            (name, bit, value)
            for name, values in vocab.items()
            for bit, value in [*enumerate(values, start=1), (_NULL_BIT, None)]
        ],
        "column_name string, bit int, cleaned_value string",
    )
    return (
        _count_users_by(user_masks, "column_name", "mask")
        .join(bit_lookup, "column_name")
        .filter(getbit("mask", "bit") == 1)
        .groupBy("column_name", "cleaned_value")
        .agg(*(F.sum(column).alias(column) for column in _COUNTS))
    )


def _count_rare(
    cleaned: DataFrame, user_risk: DataFrame, vocab: _Vocabulary
) -> DataFrame:
    rare_exprs = [
        when(_bit_position(c, values) == 0, col(c)).alias(c)
        for c, values in vocab.items()
    ]
    user_values = materialize(
        cleaned.unpivot("user_id", rare_exprs, "column_name", "cleaned_value")
        .dropna()
        .distinct()
    )
    risk_lookup = user_values.groupBy("user_id").count().join(user_risk, "user_id")
    values_with_risk = look_up(user_values, risk_lookup, ["user_id"], weight="count")
    return _count_users_by(values_with_risk, "column_name", "cleaned_value")
