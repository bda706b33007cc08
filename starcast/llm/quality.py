"""Positive-unlabelled (PU) quality classifier: trusted documents are the positives, and the rest are unlabelled."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.llm.corpus import select_texts
from starcast.llm.positive_unlabelled import fit_positive_unlabelled
from starcast.llm.spellings import build_spelling_vocabulary
from starcast.llm.text_statistics import N_FEATURES, extract_style_features
from starcast.operators.joins import broadcast_if_small
from starcast.runtime import cached, shared_value, materialise

log = logging.getLogger(__name__)


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that a document is as good as those listed in ``trusted``.

    Scores depend only on the text, and null text is scored as empty. Null, duplicate and unknown ``doc_id`` values in
    ``trusted`` are ignored. ``prior`` is the fraction of good documents and is estimated if omitted. If no document is
    trusted, all documents score 1. A very long text is processed in full by a single task.
    """
    labels = materialise(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    texts = select_texts(docs)
    vocabulary = build_spelling_vocabulary(
        texts.join(broadcast_if_small(labels), "doc_id", "left_semi")
    )
    with shared_value(docs.sparkSession, vocabulary) as vocabulary_broadcast:
        features = materialise(
            extract_style_features(texts, vocabulary_broadcast)
            .join(labels, "doc_id", "left")
            .fillna({"trusted": False})
        )
    with cached(features):
        model = fit_positive_unlabelled(features, N_FEATURES, prior)
    if model is None:
        log.warning("No document is trusted, so all pass.")
        return features.select("doc_id", lit(1.0).alias("score"))
    log.info("The share of good documents is taken to be %.3f.", model.prior)
    return features.select("doc_id", model.score().alias("score"))
