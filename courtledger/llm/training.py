"""Shared classifier utilities: bounded sampling of labelled texts, an L-BFGS optimiser and model persistence."""

from __future__ import annotations

import json
import logging
from collections import deque
from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.frames import sanitize_text
from courtledger.sources.filesystem import read_text, write_text

log = logging.getLogger(__name__)

Model = TypeVar("Model")
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10


def assign_fold(doc_id: str | Column, n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``n_folds``. Null for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % n_folds


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the ``text`` and 0/1 ``label`` of at most ``max_examples`` labelled ids, sampled by id hash.

    Rows with a null label or id are ignored. Multiple labels for an id are resolved by majority vote, with ties as 1.
    Texts are deduplicated by keeping the lexicographic maximum per id, so duplicate rows cannot enlarge the sample.
    """
    votes = labels.select(
        F.col(id_col).alias("id"),
        (F.col(label_col).cast("int") > 0).cast("int").alias("vote"),
    ).dropna()
    majority_labels = votes.groupBy("id").agg(
        (F.avg("vote") >= 0.5).cast("int").alias("label")
    )
    sampled = majority_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sampled), "id"
    )
    return texts.groupBy("id", "label").agg(F.max(sanitize_text("text")).alias("text"))


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a fitted model's parameters to a new JSON file, so that other corpora can be scored without labels."""
    write_text(
        spark,
        path,
        json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(model).items()}
        ),
    )


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    return model_cls(
        **{
            name: np.array(value)[()]
            for name, value in json.loads(read_text(spark, path)).items()
        }
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective,
    x0: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-4,
    curvature: np.ndarray | float = 1,
) -> np.ndarray:
    """Minimise a smooth objective that returns its value and gradient, using L-BFGS (Liu and Nocedal, 1989).

    Stops when the relative improvement over ten steps is below ``tolerance``; warns if ``max_steps`` is reached first.
    A rough per-coordinate ``curvature`` acts as a preconditioner, speeding up convergence on badly scaled problems.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf, loss], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if (
            recent_losses[0] - loss <= tolerance * max(abs(loss), 1)
            or np.abs(gradient).max() < 1e-9
        ):
            return x
        step = _lbfgs_direction(gradient, history, curvature)
        for _ in range(50):
            next_loss, next_gradient = objective(x + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            return x
        if step @ (next_gradient - gradient) > 1e-12:
            history.append((step, next_gradient - gradient))
        else:
            history.clear()
        x = x + step
        loss = next_loss
        gradient = next_gradient
        recent_losses.append(loss)
    log.warning(
        "The fit has not converged after %d steps; the model is usable, but more would improve it",
        max_steps,
    )
    return x


def _lbfgs_direction(
    gradient: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    curvature: np.ndarray | float,
) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / curvature / np.sqrt(gradient @ (gradient / curvature))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = (
        direction
        / curvature
        * (step @ grad_diff / (grad_diff @ (grad_diff / curvature)))
    )
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
