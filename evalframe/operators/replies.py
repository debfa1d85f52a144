"""Clean and validate judge replies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions.calls import (
    FENCE,
    bracket_span,
    extract_fenced_text,
    extract_from_first_bracket,
)
from evalframe.functions.strict_json import (
    NUMBER,
    STRING,
    ArrayShape,
    StructShape,
    NormalizedJson,
    diagnose_json,
    with_json,
)
from evalframe.functions.text import strip

# Supported reply formats.
SCORE_FORMAT = "score"
VERDICTS_FORMAT = "verdicts"
REPLY_FORMATS = (SCORE_FORMAT, VERDICTS_FORMAT)

VALID = "valid"
_REPLY_SCHEMA = StructShape(
    score=NUMBER, reason=STRING, verdicts=ArrayShape(StructShape(verdict=STRING))
)
PARSED_COLUMNS = _REPLY_SCHEMA.data_type.names

# The first character of a JSON value determines its type; any character not listed here starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def extract_payloads(replies: DataFrame) -> DataFrame:
    """Add the ``payload`` of each ``reply`` and its extraction ``method``: 'span', 'fence' or 'plain'."""
    candidates = replies.withColumns(
        {"_span": bracket_span("reply"), "_stripped": strip("reply")}
    )
    has_span = F.col("_span") != ""
    is_fenced = F.col("_stripped").startswith(FENCE)
    method = F.when(has_span, "span").when(is_fenced, "fence").otherwise("plain")
    payload = F.when(has_span, F.col("_span")).when(
        is_fenced, extract_fenced_text("_stripped")
    )
    return candidates.select(
        *replies.columns,
        method.alias("method"),
        payload.otherwise(F.col("_stripped")).alias("payload"),
    )


def normalise_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's JSON type as ``kind`` and its strict JSON as ``json_text``; 'invalid' ones are unchanged."""
    payload = F.col("payload")
    type_map = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair]
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(payload, 1, 1)), F.lit("number")
    )
    return with_json(
        payloads, "_json", payload, NormalizedJson(), control_characters=True
    ).select(
        *payloads.columns,
        F.when(F.col("_json").isNull(), "invalid").otherwise(json_type).alias("kind"),
        F.coalesce("_json.value", payload).alias("json_text"),
    )


def filter_validatable_replies(attempts: DataFrame) -> DataFrame:
    """Return the attempts that requested a supported format and received a reply."""
    return attempts.filter(
        F.col("reply").isNotNull() & F.col("reply_schema").isin(*REPLY_FORMATS)
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Validate each ``reply`` against its ``reply_schema``, adding ``payload``, ``status`` and the parsed columns.

    The status is 'no_payload', 'bad_json', 'bad_shape' or 'valid'. The 'score' format requires a numeric
    ``score`` and a string ``reason``; 'verdicts' requires a ``verdicts`` array of objects with a string
    ``verdict``. Types are not coerced. Any reply is valid if no supported format was requested.
    """
    expects_score, expects_verdicts = [
        F.col("reply_schema") == reply_format for reply_format in REPLY_FORMATS
    ]
    payloads = replies.withColumn("payload", bracket_span("reply"))
    payload_to_parse = F.when(expects_score | expects_verdicts, F.col("payload"))
    parsed = with_json(
        payloads, "_json", payload_to_parse, _REPLY_SCHEMA, control_characters=True
    ).withColumns(
        {
            "score": F.when(expects_score, F.col("_json.value.score")),
            "reason": F.when(expects_score, F.col("_json.value.reason")),
            "verdicts": F.when(expects_verdicts, F.col("_json.value.verdicts.verdict")),
        }
    )
    matches_schema = F.expr(
        "score IS NOT NULL AND reason IS NOT NULL OR forall(verdicts, item -> item IS NOT NULL)"
    )
    status = (
        F.when(~F.coalesce(expects_score | expects_verdicts, F.lit(False)), VALID)
        .when(F.col("payload") == "", "no_payload")
        .when(F.col("_json").isNull(), "bad_json")
        .when(matches_schema, VALID)
        .otherwise("bad_shape")
    )
    parsed_columns = [
        F.when(F.col("status") == VALID, F.col(name)).alias(name)
        for name in PARSED_COLUMNS
    ]
    return parsed.withColumn("status", status).select(
        *replies.columns, "payload", "status", *parsed_columns
    )


def validate_attempts(attempts: DataFrame) -> DataFrame:
    """Apply ``validate_replies`` to all attempts, giving failed ones the status 'error' or 'no_reply'."""
    failure_status = F.when(F.col("error").isNotNull(), "error").when(
        F.col("reply").isNull(), "no_reply"
    )
    parsed_columns = {
        name: F.when(failure_status.isNull(), F.col(name)) for name in PARSED_COLUMNS
    }
    return validate_replies(attempts).withColumns(
        {"status": F.coalesce(failure_status, "status"), **parsed_columns}
    )


def classify_faults(validated: DataFrame) -> DataFrame:
    """Add each rejected reply's ``fault``, which says what to change, and its ``fault_position`` in the reply.

    A 'cut' reply needs more reply tokens. One with 'no_json', with wrong 'syntax' or with 'trailing' brackets after
    its value needs a firmer instruction. Sound JSON of the wrong 'shape' needs a clearer form, and has no position.
    """
    unparsed = F.when(
        F.col("status").isin("no_payload", "bad_json"),
        extract_from_first_bracket("reply"),
    )
    diagnosed = validated.withColumn(
        "_fault", diagnose_json(unparsed, control_characters=True)
    )
    kind = F.col("_fault.kind")
    fault = (
        F.when(F.col("status") == "bad_shape", "shape")
        .when(kind == "blank", "no_json")
        .otherwise(kind)
    )
    position = F.length("reply") - F.length(unparsed) + F.col("_fault.position")
    return diagnosed.withColumns({"fault": fault, "fault_position": position}).drop(
        "_fault"
    )


def fault_report(validated: DataFrame) -> DataFrame:
    """Return each ``fault``'s count, share of replies and an example call ID, per judge and reply format."""
    group_columns = ["judge", "reply_schema"]
    aggregates = F.count("*").alias("n_replies"), F.min("call_id").alias(
        "first_call_id"
    )
    counts = (
        classify_faults(validated).groupBy(*group_columns, "fault").agg(*aggregates)
    )
    share = F.col("n_replies") / F.sum("n_replies").over(
        Window.partitionBy(*group_columns)
    )
    return counts.withColumn("share", share).filter(F.col("fault").isNotNull())
