"""Simple, unoptimised reference implementations of the jobs, using Python lists and dense matrices."""

import csv
import io
import math
from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np
import regex

from tests.support.porter import stem


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", regex.sub("[\r\n]", "", text or "").lower())


def tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*", (text or "").lower())


def stem_text(text: str | None) -> list[str]:
    return [stem(token) for token in tokens(text)]


def get_sentiment_stems(lexicon: list[dict]) -> set[str]:
    return {
        stem_text(entry["word"])[0]
        for entry in lexicon
        if entry["score"] and len(tokens(entry["word"])) == 1
    }


def terms(text: str | None, allowed_stems: set[str] | None = None) -> Counter:
    unigrams = [
        unigram
        for unigram in stem_text(text)
        if allowed_stems is None or unigram in allowed_stems
    ]
    return Counter(unigrams + [" ".join(bigram) for bigram in pairwise(unigrams)])


def vocabulary(documents: list[Counter]) -> dict[str, tuple[int, int]]:
    """Return each term's total count and document frequency, with terms sorted by code point."""
    term_counts, doc_freqs = Counter(), Counter()
    for document in documents:
        term_counts.update(document)
        doc_freqs.update(document.keys())
    return {term: (term_counts[term], doc_freqs[term]) for term in sorted(term_counts)}


def build_pruned_vocabulary(documents: list[Counter]) -> dict[str, tuple[int, int]]:
    n_docs = len(documents)
    return {
        term: (count, doc_freq)
        for term, (count, doc_freq) in vocabulary(documents).items()
        if count >= 15 and n_docs <= 1000 * doc_freq <= 600 * n_docs
    }


def build_feature_matrix(
    reviews: list[dict], train: list[dict], lexicon: list[dict]
) -> np.ndarray:
    """Build term count, cool flag and standardised square-root length features for ``reviews``, fitted on ``train``."""
    sentiment_stems = get_sentiment_stems(lexicon)
    vocab = build_pruned_vocabulary(
        [terms(review["text"], sentiment_stems) for review in train]
    )
    sqrt_lengths = np.sqrt([len(tokens(review["text"])) for review in train])
    matrix = []
    for review in reviews:
        counts = terms(review["text"], sentiment_stems)
        scaled_length = (
            math.sqrt(len(tokens(review["text"]))) - sqrt_lengths.mean()
        ) / sqrt_lengths.std(ddof=1)
        matrix.append(
            [
                *(counts[term] for term in vocab),
                np.sign(review["cool"] or 0),
                scaled_length,
            ]
        )
    return np.array(matrix, float)


def compute_principal_components(matrix: np.ndarray) -> np.ndarray:
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    return components[
        : np.argmax(np.cumsum(singular_values**2) / np.sum(singular_values**2) > 0.95)
        + 1
    ].T


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def with_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns]).astype(float)


def student_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by numerical integration, substituting t = sqrt(dof) * tan(angle)."""

    def integrate_tail(start: float) -> float:
        angles = np.linspace(
            start, min(start + 12 / math.sqrt(dof), math.pi / 2), 100_001
        )
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def fit_ols(design: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray | float]:
    """Fit ordinary least squares on a full-rank design matrix and return the estimates and diagnostics."""
    n, k = design.shape
    column_norms = np.linalg.norm(design, axis=0)
    pseudoinverse = np.linalg.pinv(design / column_norms) / column_norms[:, None]
    estimate = pseudoinverse @ labels
    residual = labels - design @ estimate
    deviance = residual @ residual
    null_deviance = np.sum((labels - labels.mean()) ** 2)
    residual_sd = math.sqrt(deviance / (n - k))
    std_error = residual_sd * np.linalg.norm(pseudoinverse, axis=1)
    leverage = np.sum(design * pseudoinverse.T, axis=1)
    one_minus_leverage = np.where(leverage < 1 - 1e-9, 1 - leverage, np.nan)
    std_residual = residual / residual_sd / np.sqrt(one_minus_leverage)
    return {
        "estimate": estimate,
        "std_error": std_error,
        "t_value": estimate / std_error,
        "p_value": np.array([student_p_value(t, n - k) for t in estimate / std_error]),
        "n": n,
        "deviance": deviance,
        "mse": deviance / n,
        "residual_sd": residual_sd,
        "r_squared": 1 - deviance / null_deviance,
        "f_statistic": (null_deviance - deviance) / (k - 1) / residual_sd**2,
        "aic": n * (math.log(2 * math.pi * deviance / n) + 1) + 2 * (k + 1),
        "fitted": design @ estimate,
        "residual": residual,
        "leverage": leverage,
        "std_residual": std_residual,
        "cooks_distance": std_residual**2 * leverage / (k * one_minus_leverage),
    }


def fit_huber(design: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a Huber regression by iteratively reweighted least squares and return the estimates and scale."""
    sqrt_weights = np.ones(len(labels))
    for _ in range(500):
        estimate = np.linalg.lstsq(
            design * sqrt_weights[:, None], labels * sqrt_weights
        )[0]
        abs_residual = np.abs(labels - design @ estimate)
        scale = np.median(abs_residual) / 0.6745
        sqrt_weights = np.sqrt(1.345 * scale / np.maximum(abs_residual, 1.345 * scale))
    return estimate, scale


def _parse_value(text: str | None, data_type: str) -> object:
    if text is None or data_type == "string":
        return text
    if data_type == "date":
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None
    if data_type == "double":
        return (
            float(text)
            if regex.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(text)
        if regex.fullmatch(r"[+-]?\d+", text) and -limit <= int(text) < limit
        else None
    )


def parse_csv_records(
    files: list[dict], entity: str, schema: dict[str, str]
) -> tuple[list[dict], int]:
    """Parse one entity's files with Python's CSV reader and return the accepted records and the rejected count."""
    accepted, n_rejected = [], 0
    for file in files:
        if file["entity"] != entity or not file["body"]:
            continue
        header, *records = csv.reader(
            io.StringIO(file["body"].replace("\r\n", "\n"), newline="")
        )
        for record in records:
            raw_values = {
                name or "row_id": None if text in ("", "NA") else text
                for name, text in zip(header, record)
            }
            if len(record) != len(header) or raw_values[f"{entity}_id"] is None:
                n_rejected += 1
                continue
            values = {
                name: _parse_value(raw_values.get(name), data_type)
                for name, data_type in schema.items()
            }
            bad_values = sum(
                value is None and raw_values.get(name) is not None
                for name, value in values.items()
            )
            source = "train" if "stars" in header else "test"
            accepted.append(
                file | values | {"bad_values": bad_values, "source": source}
            )
    return accepted, n_rejected
