"""Chat template expressions, shared by training and inference to keep their formats consistent.

The expressions read the columns ``system_prompt``, ``question`` and ``answer`` and a template's
``user_marker``, ``model_marker`` and ``end_marker``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName, to_column
from evalframe.functions.text import strip

USER = "user"
MODEL = "model"
SYSTEM_SEPARATOR = "\n\n"


class Template(NamedTuple):
    family: str
    user_marker: str
    model_marker: str
    end_marker: str


# Template families that can be detected in a text, in order of precedence.
TURN = Template("turn", "<|turn>user\n", "<|turn>model\n", "<turn|>\n")
START_OF_TURN = Template(
    "start_of_turn",
    "<start_of_turn>user\n",
    "<start_of_turn>model\n",
    "<end_of_turn>\n",
)
KNOWN_TEMPLATES = (TURN, START_OF_TURN)


def user_content() -> Column:
    """Combine the system prompt and question into one user message, for models without a system role."""
    return F.concat(strip("system_prompt"), F.lit(SYSTEM_SEPARATOR), strip("question"))


def inference_prompt() -> Column:
    """Build the inference prompt: the user turn followed by an open model turn."""
    return F.concat("user_marker", user_content(), "end_marker", "model_marker")


def training_text() -> Column:
    """Append the answer and end marker to the inference prompt. Equivalent to rendering ``training_messages``."""
    return F.concat(inference_prompt(), strip("answer"), "end_marker")


def message(role: Column | str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def training_messages() -> Column:
    """Build the user and model messages for one training example."""
    return F.array(message(USER, user_content()), message(MODEL, strip("answer")))


def render(messages: ColumnOrName) -> Column:
    """Render user and model messages as a single string, closing every turn with the end marker."""

    def render_turn(msg: Column) -> Column:
        role_marker = F.when(msg["role"] == USER, F.col("user_marker")).otherwise(
            F.col("model_marker")
        )
        return F.concat(role_marker, msg["content"], "end_marker")

    return F.array_join(F.transform(messages, render_turn), "")


def split_exchanges(text: ColumnOrName, user_marker: ColumnOrName) -> Column:
    """Split a rendered chat into exchanges on the user marker."""
    return F.split(text, F.regexp_replace(user_marker, r"\p{Punct}", r"\\$0"))


def extract_response(exchange: Column, model_marker: ColumnOrName) -> Column:
    """Extract the text that loss is computed on: everything after the first model marker, or null if there is none."""
    marker_pos = F.position(model_marker, exchange)
    return F.when(
        marker_pos > 0, F.substr(exchange, marker_pos + F.length(model_marker))
    )


def by_detected_template(
    text: ColumnOrName, value_fn: Callable[[Template], Column | str]
) -> Column:
    """Return ``value_fn`` of the first known template whose user marker occurs in the text, or null if none matches."""
    branches = [
        F.when(
            to_column(text).contains(template.user_marker.rstrip()), value_fn(template)
        )
        for template in KNOWN_TEMPLATES
    ]
    return F.coalesce(*branches)
