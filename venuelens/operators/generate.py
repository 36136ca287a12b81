"""Table-wide text generation with a caller-supplied model.

Prompts are built with Column expressions; ``generate`` runs the model over
Arrow batches in ``mapInPandas``, so a model is loaded once per task and
called on a batch of prompts. A failing batch is retried row by row and a
failing row yields an ``error`` instead of failing the job.

A model is any picklable callable ``list[str] -> list[str]``. The default,
``extractive_model``, is a deterministic stand-in that needs no weights: it
reports the most frequent content words of the prompt's input text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Model = Callable[[list[str]], list[str]]
_WORD = re.compile(r"[^\W\d_]{4,}", re.UNICODE)
# Words the stand-in model leaves out of its summaries.
_SKIP = {"that", "with", "this", "from", "were", "have", "about", "their", "there", "what", "which", "would",
         "restaurant", "reviews", "review", "summary", "market", "data", "provide", "insights", "location",
         "write", "give", "following", "text"}


def extractive_model(prompts: list[str]) -> list[str]:
    """Deterministic stand-in model: the five most frequent content words of each prompt."""
    out = []
    for p in prompts:
        body = p.split("\n", 1)[1] if "\n" in p else p
        words = Counter(w.lower() for w in _WORD.findall(body) if w.lower() not in _SKIP)
        top = ", ".join(w for w, _ in sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:5])
        out.append(f"Summary: frequent themes are {top}." if top else "Summary: no themes found.")
    return out


def generate(df: DataFrame, prompt: Column, key_cols: list[str], model: Model | None = None,
             text_col: str = "text", error_col: str = "error") -> DataFrame:
    """(keys..., prompt, text, error) for every row; ``model=None`` uses the stand-in model."""
    fn = model or extractive_model
    base = df.select(*key_cols, prompt.alias("prompt"))
    fields = [f for f in base.schema.fields]
    schema = T.StructType(fields + [T.StructField(text_col, T.StringType()), T.StructField(error_col, T.StringType())])

    def run(batches):
        for pdf in batches:
            prompts = pdf["prompt"].fillna("").tolist()
            texts: list = [None] * len(prompts)
            errors: list = [None] * len(prompts)
            try:
                got = fn(prompts)
                if len(got) != len(prompts):
                    raise ValueError("model returned a different number of texts")
                texts = list(got)
            except Exception:
                for i, p in enumerate(prompts):
                    try:
                        texts[i] = fn([p])[0]
                    except Exception as exc:
                        errors[i] = f"{type(exc).__name__}: {exc}"
            out = pdf.copy()
            out[text_col] = pd.Series(texts, dtype=object)
            out[error_col] = pd.Series(errors, dtype=object)
            yield out

    return base.mapInPandas(run, schema)


def market_prompt(location: Column, total: Column, avg: Column, high: Column) -> Column:
    return F.format_string(
        "Give market insights for a new restaurant in %s.\n%s restaurants nearby, mean rating %s, %s rated 4 or better.",
        F.coalesce(location, F.lit("Unknown")), F.coalesce(total.cast("string"), F.lit("unknown")),
        F.coalesce(F.format_number(avg, 2), F.lit("n/a")), F.coalesce(high.cast("string"), F.lit("unknown")))


def review_prompt(name: Column, text: Column, rating: Column) -> Column:
    return F.format_string("Summarise this review of %s (rating %s).\n%s", F.coalesce(name, F.lit("a restaurant")),
                           F.coalesce(rating.cast("string"), F.lit("n/a")), F.coalesce(text, F.lit("")))


def digest_prompt(name: Column, reviews_text: Column) -> Column:
    return F.concat(F.lit("Summarise the reviews of "), F.coalesce(name, F.lit("a restaurant")),
                    F.lit(": overall sentiment, strengths, improvements and target audience.\n"), reviews_text)
