"""Preference pairs as text for training, with DataFrame functions only.

The turns that a chosen and a rejected conversation begin with alike are the prompt, rendered once. What
follows in either is its completion; a mask tells which parts of it the model is to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
_MASK = "array<struct<start:int,end:int>>"
START, END = "<|im_start|>", "<|im_end|>"


def _turns(name: str) -> Column:
    def clean(text: Column) -> Column:
        # every mark begins like this, and no new one can form
        return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.transform(F.coalesce(F.col(f"`{name}`"), F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(clean(t["role"]), F.lit("")).alias("role"), clean(t["text"]).alias("text"))).cast(TURNS)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END + "\n"))), "")


def _learned(turns: Column) -> Column:
    """Where the assistant's words and end marks lie in the rendered turns, in code points."""
    def step(now: Column, t: Column) -> Column:
        start = now["at"] + F.length(_head(t))
        end = start + F.length(t["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(_MASK)
        return F.struct((end + 1).alias("at"), F.when(t["role"] == "assistant", F.concat(now["spans"], span)).otherwise(now["spans"]).alias("spans"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(_MASK).alias("spans")), step, lambda now: now["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Add the shared prompt and both completions of pairs of conversations (arrays of role and text).

    Adds ``prompt_turns``, ``prompt``, ``chosen_completion``, ``chosen_mask``, ``rejected_completion`` and
    ``rejected_mask``; a mask lists the parts (start, end) of its completion that count in the loss. A blank
    breaks every ``<|`` in turns, so that no turn can hold the format's own marks. A NULL conversation has no turns, a NULL role or text is empty. Equal
    conversations are all prompt, with empty completions. Input columns of the added names are replaced.
    """
    differs = F.filter(F.sequence(F.lit(0), F.greatest(F.size("__c"), F.size("__r"))),
                       lambda i: ~F.get("__c", i).eqNullSafe(F.get("__r", i)))
    out = (pairs.withColumn("__c", _turns(chosen)).withColumn("__r", _turns(rejected))
           .withColumn("prompt_turns", F.coalesce(F.array_min(differs), F.size("__c")))
           .withColumn("prompt", _rendered(F.slice("__c", F.lit(1), F.col("prompt_turns")))))
    for name, turns in (("chosen", "__c"), ("rejected", "__r")):
        rest = F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
        out = out.withColumn(f"{name}_completion", _rendered(rest)).withColumn(f"{name}_mask", _learned(rest))
    return out.drop("__c", "__r")
