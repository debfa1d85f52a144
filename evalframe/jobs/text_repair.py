"""Migrate legacy training texts to the current chat format.

Writes these Parquet tables to the store:

- ``texts``: valid texts, each starting with its inference prompt
- ``quarantined_texts``: the remaining texts, unmodified, with the rejection reason
- ``export_counts``: text counts by export and status
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.functions.text import strip
from evalframe.operators.prompts import with_template
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

# Turn delimiters for all current and legacy formats. Each is followed by a newline.
_TURN_START_PATTERN = r"(?:<\|turn>|<start_of_turn>)(?:system|user|model|assistant)|\[\[(?:rule|ask|say)\]\]"
_TURN_END_PATTERN = r"<turn\|>|<end_of_turn>|\[\[end\]\]"
_BOS_TOKEN = "<bos>"
# Maps each one-letter role code to its names in start markers. End markers are encoded as ".".
_ROLES = {"S": "system|rule", "U": "user|ask", "M": "model|assistant|say"}
_ROLE_SEQUENCE_PATTERN = r"\A(?:S\.)?(?:U\.M\.)++\z"


def run(texts: DataFrame, templates: DataFrame, store: Store) -> DataFrame:
    """Run the job and return each text's ``status`` and, if valid, its ``new_text``."""
    repaired = repair_texts(texts, templates)
    prefix_error = F.raise_error(
        F.concat(F.lit("a text doesn't begin with its inference prompt: "), "text_id")
    )
    checked = F.when(
        ~F.col("new_text").startswith(chat.inference_prompt()), prefix_error
    ).otherwise(F.col("new_text"))
    raw_text = F.when(F.col("new_text").isNull(), F.col("text")).alias("text")
    outcomes = materialise(
        repaired.select(
            "text_id", "export_id", "status", checked.alias("new_text"), raw_text
        )
    )
    is_valid = F.col("new_text").isNotNull()
    tables = {
        "texts": outcomes.filter(is_valid).selectExpr(
            "text_id", "export_id", "new_text AS text"
        ),
        "quarantined_texts": outcomes.filter(~is_valid).selectExpr(
            "text_id", "export_id", "text", "status AS reason"
        ),
        "export_counts": outcomes.groupBy("export_id", "status").agg(
            F.count("*").alias("n_texts")
        ),
    }
    store.write_all(tables)
    return outcomes.select("text_id", "status", "new_text")


def repair_texts(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Re-render each text with its model's chat template, adding ``status`` and ``new_text``.

    The first turn is rebuilt to match the inference prompt. A text must consist of an optional BOS token and system
    turn (both dropped), followed by user/model turn pairs with nothing between turns. Otherwise it is 'unparsable'.
    """
    marker = f"(?:{_TURN_START_PATTERN}|{_TURN_END_PATTERN})\n"
    segmented = with_template(texts, templates, "left").withColumns(
        {
            "_shape": F.array_join(
                F.transform(
                    F.regexp_extract_all("text", F.lit(marker), 0), _role_letter
                ),
                "",
            ),
            "_pieces": F.split("text", marker),
        }
    )
    # Start and end markers alternate, so odd indices hold turn content and even indices hold text outside turns.
    extra_text = F.filter(
        "_pieces",
        lambda part, i: (i % 2 == 0) & (part != "") & ((i > 0) | (part != _BOS_TOKEN)),
    )
    is_parsable = F.col("_shape").rlike(_ROLE_SEQUENCE_PATTERN) & (
        F.size(extra_text) == 0
    )
    first_answer_index = F.when(F.col("_shape").startswith("S"), 5).otherwise(3)
    remaining_turns = F.transform(
        F.filter("_pieces", lambda _, i: (i % 2 == 1) & (i >= first_answer_index)),
        lambda content, i: chat.message(
            F.when(i % 2 == 0, chat.MODEL).otherwise(chat.USER), strip(content)
        ),
    )
    rendered = chat.render(
        F.concat(F.array(chat.message(chat.USER, chat.user_content())), remaining_turns)
    )
    error_status = (
        F.when(F.col("user_marker").isNull(), "no_template")
        .when(F.col("question").isNull(), "no_question")
        .when(F.col("text").isNull() | ~is_parsable, "unparsable")
    )
    success_status = F.when(F.col("new_text") == F.col("text"), "unchanged").otherwise(
        "repaired"
    )
    return (
        segmented.withColumn("status", error_status)
        .withColumn("new_text", F.when(F.col("status").isNull(), rendered))
        .withColumn("status", F.coalesce("status", success_status))
        .drop("_shape", "_pieces")
    )


def _role_letter(marker: Column) -> Column:
    return F.coalesce(
        *[F.when(marker.rlike(pattern), letter) for letter, pattern in _ROLES.items()],
        F.lit("."),
    )
