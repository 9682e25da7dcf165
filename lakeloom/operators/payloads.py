"""Recover tool calls from agent replies and classify them; nothing is executed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import exact_json, single_json, strip_unicode, variant_kind, with_numbers_as_text

# Tools an agent may call, by exact name.
REGISTERED_TOOLS = ["build_from_text"]


def triage(replies: DataFrame, tools: list[str] = REGISTERED_TOOLS, text: str = "reply_text") -> DataFrame:
    """(reply_id, kind, tool, arg_text, arg_model, fallback_text) per reply.

    The stripped reply is parsed as one standard JSON value; if that fails
    and it has a '{' before a later '}', the text from the first '{' to the
    last '}' is parsed instead.  An object with a ``tool`` key is a 'call'
    of a registered tool or an 'unknown_tool'; anything else falls back to
    the raw text.  A ``tool`` that is no string is given as its compact JSON text.
    """
    s = strip_unicode(F.col(text))
    first = F.instr(s, "{")
    last = F.length(s) - F.instr(F.reverse(s), "}") + 1
    inner = F.when((first > 0) & (F.instr(s, "}") > 0) & (last > first),
                   F.substring(s, first, last - first + 1))
    staged = (replies.withColumn("_v1", single_json(s))
              .withColumn("_v", F.coalesce(F.col("_v1"), single_json(inner)))
              .withColumn("_tool", F.when(variant_kind(F.col("_v")) == "object",
                                          F.variant_get(F.col("_v"), "$.tool", "variant"))))
    tool = F.col("_tool")
    is_call = tool.isNotNull()
    tool_text = F.when(variant_kind(tool) == "string", F.try_variant_get(tool, "$", "string")) \
        .otherwise(F.coalesce(exact_json(F.from_json(with_numbers_as_text(
            F.when(F.col("_v1").isNotNull(), s).otherwise(inner)), "tool string")["tool"]), F.lit("null")))
    args = F.when(is_call, F.variant_get(F.col("_v"), "$.args", "variant"))

    def arg(name):
        """The argument's value when it is a string; values of other types are not text."""
        value = F.when(variant_kind(args) == "object", F.variant_get(args, f"$.{name}", "variant"))
        return F.when(variant_kind(value) == "string", F.try_variant_get(value, "$", "string"))

    kind = (F.when(~is_call, F.lit("fallback"))
            .when((variant_kind(tool) == "string") & tool_text.isin(tools), F.lit("call"))
            .otherwise(F.lit("unknown_tool")))
    return staged.select(
        "reply_id", kind.alias("kind"),
        F.when(is_call, tool_text).alias("tool"),
        F.when(is_call, arg("text")).alias("arg_text"),
        F.when(is_call, arg("model")).alias("arg_model"),
        F.when(~is_call, F.col(text)).alias("fallback_text"))
