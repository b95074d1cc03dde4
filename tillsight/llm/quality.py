"""Perplexity-based quality filtering, with per-language thresholds calibrated on trusted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.kneser_ney import fit_kneser_ney, score_documents
from tillsight.llm.tables import has_words
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.quantiles import grouped_quantiles
from tillsight.operators.sampling import chance
from tillsight.runtime import checkpoint


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `lang`, `trained_on`, `perplexity`, `bucket`, `threshold` and `keep` for every row.

    `trusted_ids` lists the `doc_id` of documents known to be good. A Kneser-Ney model is trained on all but
    `holdout_fraction` of them, split by text so that duplicates land in the same split. A language's `threshold` is
    the exact `quantile` of its held-out perplexities, so about that fraction of good documents is kept, regardless
    of how much low-quality text there is. `bucket` is the row's perplexity tercile among all documents of its
    language: `head`, `middle` or `tail`. Training documents score better than they would if unseen.

    A null or blank text has no perplexity and is not kept. A text that cannot be evaluated, because its `lang` is
    null or lacks training or held-out text, is kept. Tied perplexities get the same result, and the threshold is
    inclusive. Duplicate rows are each counted and returned, other columns are ignored, and empty input yields an
    empty result.
    """
    trusted = broadcast_if_small(
        checkpoint(trusted_ids.selectExpr("doc_id", "TRUE AS trusted").distinct())
    )
    texts = documents.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("text").cast("string"),
        has_words("text").alias("has_words"),
        chance(["text"], holdout_fraction, seed).alias("held_out"),
    )
    model = fit_kneser_ney(texts.filter("NOT held_out").join(trusted, "doc_id", "semi"))
    scored = checkpoint(
        score_documents(texts, model)
        .join(trusted, "doc_id", "left")
        .fillna(False, "trusted")
    )

    samples = scored.selectExpr(
        "*",
        "explode(IF(trusted AND held_out, array('all', 'good'), array('all'))) AS sample",
    )
    probabilities = {"head": 1 / 3, "middle": 2 / 3, "threshold": quantile}
    # Safe to broadcast: only the model's languages have perplexities, and their number is bounded.
    quantiles = F.broadcast(
        checkpoint(
            grouped_quantiles(samples, ["lang", "sample"], "perplexity", probabilities)
        )
    )
    terciles = quantiles.filter("sample = 'all'").select("lang", "head", "middle")
    thresholds = quantiles.filter("sample = 'good'").select("lang", "threshold")
    return (
        scored.join(thresholds, "lang", "left")
        .join(terciles, "lang", "left")
        .selectExpr(
            "doc_id",
            "lang",
            "trusted AND NOT held_out AND perplexity IS NOT NULL AS trained_on",
            "perplexity",
            """CASE WHEN perplexity <= head THEN 'head' WHEN perplexity <= middle THEN 'middle'
            WHEN perplexity > middle THEN 'tail' END AS bucket""",
            "threshold",
            "has_words AND coalesce(perplexity <= threshold, TRUE) AS keep",
        )
    )
