"""Map dataset-specific column names to the standard question, answer and context fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import has_enough_context, metrics_for
from evalframe.functions.text import is_filled, empty_if_null, to_text
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_id, number_rows
from evalframe.settings import SPLIT_KEY

# Candidate source column names for each field, in order of preference.
ALIASES = {
    "question": ("question", "input", "query", "prompt", "instruction"),
    "answer": ("answer", "expected_answer", "output", "response", "completion"),
    "context": ("context", "retrieval_context", "reference", "passage", "background"),
}
ALIAS_COLUMNS = [alias for aliases in ALIASES.values() for alias in aliases]
_FIELD_COLUMNS = [f"{field}_field" for field in ALIASES]


def _add_missing_aliases(df: DataFrame) -> DataFrame:
    missing_aliases = [alias for alias in ALIAS_COLUMNS if alias not in df.columns]
    return df.withColumns(
        {alias: F.lit(None).cast("string") for alias in missing_aliases}
    )


def _alias_presence_flags(df: DataFrame, field: str) -> Column:
    """Return a boolean array indicating which of the field's aliases are populated in each row."""
    return F.array(
        *[is_filled(alias, df.schema[alias].dataType) for alias in ALIASES[field]]
    )


def profile_fields(
    df: DataFrame, group_cols: Sequence[str] = SPLIT_KEY, order_col: str = "row_id"
) -> DataFrame:
    """Profile each group's columns in a single pass, without shuffling the text.

    ``question_field``, ``answer_field`` and ``context_field`` each name the first populated alias in the
    group's first row. A group is ``usable`` if it has both a question and an answer field.
    ``n_covered`` counts rows where the selected context field is populated, and determines ``has_context`` and
    ``metrics``. ``n_question``, ``n_answer`` and ``n_context`` count rows where any alias of the field is
    populated, and ``columns_found`` lists the aliases with at least one non-null value.
    """
    df = _add_missing_aliases(df)
    flagged = df.withColumns(
        {f"_{field}": _alias_presence_flags(df, field) for field in ALIASES}
    )
    # 1-based position of each field's first populated alias, or 0 if there is none.
    alias_position = {
        field: F.array_position(f"_{field}", True).cast("int") for field in ALIASES
    }
    selected_index = {
        field: F.min_by(alias_position[field], order_col) - 1 for field in ALIASES
    }
    context_counts = F.array(
        *[
            F.count_if(F.get("_context", index))
            for index in range(len(ALIASES["context"]))
        ]
    )
    found_aliases = F.array(
        *[F.when(F.count(alias) > 0, alias) for alias in ALIAS_COLUMNS]
    )
    profile = flagged.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.min_by("row_id", order_col).alias("first_row_id"),
        F.array_compact(found_aliases).alias("columns_found"),
        F.coalesce(F.get(context_counts, selected_index["context"]), F.lit(0)).alias(
            "n_covered"
        ),
        *[
            F.count_if(alias_position[field] > 0).alias(f"n_{field}")
            for field in ALIASES
        ],
        *[
            F.get(F.lit(list(ALIASES[field])), selected_index[field]).alias(
                f"{field}_field"
            )
            for field in ALIASES
        ],
    )
    has_context = has_enough_context("n_covered", "n_rows")
    return profile.withColumns(
        {
            "usable": F.col("question_field").isNotNull()
            & F.col("answer_field").isNotNull(),
            "has_context": has_context,
            "metrics": metrics_for(has_context),
        }
    )


def apply_fields(
    df: DataFrame, profile: DataFrame, group_cols: Sequence[str] = SPLIT_KEY
) -> DataFrame:
    """Replace the alias columns with ``question``, ``expected_answer`` and ``context`` string columns.

    Rows in groups that aren't ``usable`` are dropped.
    """
    return _resolve_aliases(
        join_skewed_groups(
            df,
            profile.filter("usable").select(*group_cols, *_FIELD_COLUMNS),
            group_cols,
        )
    )


def _resolve_aliases(df: DataFrame) -> DataFrame:
    df = _add_missing_aliases(df)
    values = {
        alias: F.col(alias).cast("string")
        for alias in ALIASES["question"] + ALIASES["answer"]
    }
    values |= {
        alias: to_text(alias, df.schema[alias].dataType) for alias in ALIASES["context"]
    }

    def resolve_field(field: str) -> Column:
        selected_alias = F.col(f"{field}_field")
        return F.coalesce(
            *[
                F.when(selected_alias == alias, values[alias])
                for alias in ALIASES[field]
            ]
        )

    return df.select(
        *[name for name in df.columns if name not in ALIAS_COLUMNS + _FIELD_COLUMNS],
        resolve_field("question").alias("question"),
        resolve_field("answer").alias("expected_answer"),
        empty_if_null(resolve_field("context")).alias("context"),
    )


def standardise(df: DataFrame) -> DataFrame:
    """Convert all usable splits to a common schema, with ``idx`` numbering each split's rows in ``row_id`` order.

    Row numbers and field mappings carry no text, so the text columns are shuffled only once, by ``row_id``.
    """
    field_mapping = (
        profile_fields(df).filter("usable").select(*SPLIT_KEY, *_FIELD_COLUMNS)
    )
    row_numbers = number_rows(
        df.select("row_id", *SPLIT_KEY), SPLIT_KEY, by_id("row_id"), "idx"
    )
    texts = _add_missing_aliases(df).select("row_id", *ALIAS_COLUMNS)
    return _resolve_aliases(
        join_skewed_groups(row_numbers, field_mapping, SPLIT_KEY).join(texts, "row_id")
    )
