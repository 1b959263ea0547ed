"""NumPy routines that run on bounded batches of time series inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return arrays.flatten().to_numpy().astype(float).reshape(len(arrays), -1)


def sum_batches(
    batches: Iterator[pa.RecordBatch], statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the sum of ``statistic`` over a partition, or nothing if it is empty."""
    total = sum(statistic(batch) for batch in batches if len(batch))
    if np.ndim(total):
        yield pa.record_batch({"total": [np.asarray(total, float).tobytes()]})


def resampled_correlations(
    batches: Iterator[pa.RecordBatch], draws: int
) -> Iterator[pa.RecordBatch]:
    """Bootstrap the correlation of each row's ``x`` and ``y``, skipping zero-variance resamples."""
    for batch in batches:
        for row in batch.to_pylist():
            rng = np.random.default_rng(abs(row["seed"]))
            pairs = np.array([row["x"], row["y"]])
            n_pairs, coefficient_chunks = pairs.shape[1], []
            chunk_size = max(1, 100_000 // n_pairs)
            for offset in range(0, draws, chunk_size):
                indices = rng.integers(
                    n_pairs, size=(min(chunk_size, draws - offset), n_pairs)
                )
                x, y = pairs[0][indices], pairs[1][indices]
                has_variance = (np.ptp(x, axis=1) > 0) & (np.ptp(y, axis=1) > 0)
                coefficient_chunks.append(
                    (
                        _standardize_rows(x[has_variance])
                        * _standardize_rows(y[has_variance])
                    ).sum(axis=1)
                )
            coefficients = np.concatenate(coefficient_chunks).clip(-1, 1)
            yield pa.record_batch(
                {"month": [row["month"]], "coefficients": [coefficients]}
            )


def _standardize_rows(matrix: np.ndarray) -> np.ndarray:
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def best_matches(tile: pa.Table) -> pa.Table:
    """Find each curve's most correlated curve in its ``other`` block; break ties by lowest ID."""
    tile = tile.sort_by("district_id")
    ids = tile["district_id"].to_numpy()
    curves = _standardize_rows(to_matrix(tile["curve"]))
    correlations = curves @ curves.T
    # Scores must be exactly symmetric, otherwise nearest-neighbour links could form cycles.
    scores = np.round(np.maximum(correlations, correlations.T), 9)
    scores[tile["other"].to_numpy()[:, None] != tile["block"].to_numpy()] = -np.inf
    np.fill_diagonal(scores, -np.inf)
    matches = {
        "district_id": ids,
        "nearest_id": ids[scores.argmax(1)],
        "score": scores.max(1),
    }
    return pa.table(matches).filter(np.isfinite(matches["score"]))


def back_project(
    reports: pa.Table, shares: np.ndarray, n_days: int, iterations: int
) -> pa.Table:
    """Estimate one district's daily onsets by expectation-maximisation.

    ``shares`` is the reporting delay distribution, indexed by delay in days.
    """
    max_delay = len(shares) - 1
    reported = np.zeros(n_days, dtype=np.int64)
    np.add.at(reported, reports["day"].to_numpy(), reports["cases"].to_numpy())
    onsets = np.ones(n_days + max_delay)
    observation_probs = np.convolve(np.ones(n_days), shares[::-1])
    for _ in range(iterations):
        observed_to_expected = _safe_divide(
            reported, np.convolve(onsets, shares, "valid")
        )
        onsets *= _safe_divide(
            np.convolve(observed_to_expected, shares[::-1]), observation_probs
        )
    days = np.arange(n_days - max_delay, dtype=np.int32)
    return pa.table(
        {
            "district_id": pa.repeat(reports["district_id"][0], len(days)),
            "day": days,
            "reported_cases": reported[days],
            "onsets": onsets[days + max_delay],
        }
    )


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros(len(divisor)), where=divisor != 0)


def week_totals(districts: pa.RecordBatch, weeks: np.ndarray) -> np.ndarray:
    """Return the case total for each given week, followed by the number of districts with cases."""
    counts = to_matrix(districts["cases"])[:, weeks]
    return np.append(counts.sum(axis=0), counts.any(axis=1).sum())


def lagged_poisson_terms(
    districts: pa.RecordBatch, weeks: np.ndarray, parameters: dict[int, np.ndarray]
) -> np.ndarray:
    """Return one row of Poisson terms per model; ``parameters`` is keyed by lag in weeks."""
    counts = to_matrix(districts["cases"])[:, weeks]
    coverage = to_matrix(districts["coverage"])
    return np.array(
        [
            _compute_poisson_terms(
                counts, np.pad(coverage, [(0, 0), (lag, 0)])[:, weeks], model_params
            )
            for lag, model_params in parameters.items()
        ]
    )


def _compute_poisson_terms(
    counts: np.ndarray, exposure: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return a batch's log likelihood, gradient and Fisher information, flattened in that order.

    ``parameters`` are the week effects followed by the coefficient of ``exposure``. Conditional on
    their total, a district's weekly counts are multinomial, which eliminates the district fixed
    effects exactly.
    """
    log_probs = parameters[:-1] + parameters[-1] * exposure
    log_probs -= np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    expected = counts.sum(axis=1, keepdims=True) * probs
    centred = exposure - (probs * exposure).sum(axis=1, keepdims=True)
    gradient = np.append(
        (counts - expected).sum(axis=0), ((counts - expected) * centred).sum()
    )
    cross_terms = (expected * centred).sum(axis=0, keepdims=True)
    information = np.block(
        [
            [np.diag(expected.sum(axis=0)) - expected.T @ probs, cross_terms.T],
            [cross_terms, (expected * centred**2).sum()],
        ]
    )
    return np.concatenate([[(counts * log_probs).sum()], gradient, information.ravel()])
