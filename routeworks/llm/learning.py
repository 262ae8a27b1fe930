"""Small linear models and helpers for collecting bounded training samples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from routeworks.llm.words import to_binary_array, to_byte_buffer


def draw(*columns: str) -> str:
    """Return SQL that hashes `columns` to a deterministic value in [0, 1), so that retries sample the same rows."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D"


def lowest_draws(rows: DataFrame, most: int) -> list[Row]:
    """Collect up to `most` distinct rows with the lowest `draw` values, in ascending order."""
    return rows.distinct().orderBy("draw").limit(most).collect()


def sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    """Normalize rows of counts to unit vectors, taking square roots so that frequent features do not dominate."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def pack_features(features: np.ndarray) -> pa.Array:
    """Quantize features in [0, 1] to one byte each and pack each row into a binary value."""
    quantized = np.rint(np.clip(features, 0, 1) * 255).astype(np.uint8)
    return to_binary_array(
        quantized.ravel(), np.arange(len(quantized) + 1) * quantized.shape[1]
    )


def unpack_features(packed: pa.Array | list[bytes], width: int) -> np.ndarray:
    quantized, _ = to_byte_buffer(
        packed if isinstance(packed, pa.Array) else pa.array(packed, pa.binary())
    )
    return quantized.reshape(-1, width) / np.float32(255)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(log_odds, np.float64) / 2)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Compute the margins. Unlike with a BLAS product, a row's sum does not depend on its position in the batch."""
        return (
            np.einsum("ij,j->i", features, self.weights.astype(features.dtype))
            + self.bias
        )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, max_iterations: int = 25
) -> LinearModel:
    """Fit an L2-regularized logistic regression using Newton's method. Targets must be in [0, 1]."""
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    coefficients = np.zeros(design.shape[1])
    for _ in range(max_iterations):
        probabilities = sigmoid(design @ coefficients.astype(design.dtype))
        weighted_design = (
            design
            * np.sqrt(probabilities * (1 - probabilities)).astype(design.dtype)[:, None]
        )
        gradient = (probabilities - targets).astype(
            design.dtype
        ) @ design + penalty * coefficients
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(coefficients)),
            gradient,
        )
        coefficients -= step
        if gradient @ step < 1e-3:
            break
    return LinearModel(coefficients[:-1], float(coefficients[-1]))


def calibrate(
    model: LinearModel, features: np.ndarray, is_positive: np.ndarray
) -> LinearModel:
    """Apply Platt scaling so that the model's margins are log odds on these examples (Platt, 1999).

    Return the model unchanged if either class is missing or the fitted slope is not positive.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    calibrator = fit_logistic(
        model(features).astype(np.float64)[:, None], targets, penalty=1e-3
    )
    slope = float(calibrator.weights[0])
    if not (n_positive and n_negative and slope > 0):
        return model
    return LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)


def fit_support_vector_machine(
    features: np.ndarray, is_positive: np.ndarray, cost: float, epochs: int = 30
) -> LinearModel:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    multipliers = [0.0] * len(features)
    diagonal_penalty = 1 / (2 * cost)
    hessian_diagonal = (
        np.einsum("ij,ij->i", features, features) + 1 + diagonal_penalty
    ).tolist()
    weights = np.zeros(features.shape[1], features.dtype)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        largest_step = 0.0
        for row in rng.permutation(len(features)).tolist():
            gradient = (
                signs[row] * (float(features[row] @ weights) + bias)
                - 1
                + diagonal_penalty * multipliers[row]
            )
            if step := max(-multipliers[row], -gradient / hessian_diagonal[row]):
                multipliers[row] += step
                weights += step * signs[row] * features[row]
                bias += step * signs[row]
                largest_step = max(largest_step, abs(step))
        if largest_step < 1e-2:
            break
    return LinearModel(weights, bias)
