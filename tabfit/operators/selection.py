"""Hyperparameter grids, keyed cross-validation and model selection.

Folds come from a hash of the row key, so every candidate sees the same folds
and the result does not depend on partitioning. The training rows are persisted
once; each fold is a filter on them. Fits for different candidates and folds run
as concurrent Spark jobs from a small thread pool, and each fit is itself
distributed; only parameters and metrics reach the driver.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import product
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.metrics import METRICS, metric_aggregates
from tabfit.operators.models import fit_model, formula_features, make_regressor
from tabfit.operators.sampling import assign_folds

log = logging.getLogger(__name__)

# Parameters each model family accepts in a grid.
FAMILY_PARAMS = {
    "LinearRegression": ["regParam", "elasticNetParam"],
    "GeneralizedLinearRegression": ["regParam"],
    "DecisionTreeRegressor": ["maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain"],
}
FAMILIES = list(FAMILY_PARAMS)
LARGER_IS_BETTER = {"r2": True, "var": True, "rmse": False, "mse": False, "mae": False}


@dataclass(frozen=True)
class Candidate:
    """One model to try: its number in grid order, family and parameters (grid order)."""

    number: int
    family: str
    params: tuple[tuple[str, float], ...] = ()

    @property
    def params_text(self) -> str:
        """'name=value' pairs sorted by name, joined by ', ' ('' for defaults)."""
        return ", ".join(f"{k}={_fmt(v)}" for k, v in sorted(self.params))

    @property
    def label(self) -> str:
        """Family followed by the parameter values in grid order, e.g. 'LinearRegression[0.5]'."""
        return f"{self.family}[{', '.join(_fmt(v) for _, v in self.params)}]"

    def param_map(self) -> dict[str, float]:
        return dict(self.params)


def _fmt(v: Any) -> str:
    return str(v).lower() if isinstance(v, bool) else v if isinstance(v, str) else repr(float(v))


def expand_grid(rows: Iterable[tuple[str | None, str | None, float | None]],
                families: Sequence[str] = FAMILIES, first_number: int = 1,
                knows: Callable[[str, str], bool] = lambda family, name: name in FAMILY_PARAMS.get(family, [])) -> list[Candidate]:
    """Candidates of one grid from its rows ``(family, param_name, param_value)`` in order.

    Families are those named, in the order of ``families`` (all of them if
    none is named); a row without a family applies to every family. A family's
    candidates are the Cartesian product of the value lists of the names it
    knows, names in order of first appearance and the first varying slowest.
    Unknown names are skipped with one warning per name and family; a family
    with no known names gets one candidate with its defaults.
    """
    rows = list(rows)
    named = []
    for fam, _, _ in rows:
        if fam is not None and fam not in named:
            named.append(fam)
    grid_families = [f for f in families if f in named] + [f for f in named if f not in families] or list(families)
    candidates: list[Candidate] = []
    warned: set[tuple[str, str]] = set()
    number = first_number
    for fam in grid_families:
        values: dict[str, list[float]] = {}
        for row_fam, name, value in rows:
            if name is None or (row_fam is not None and row_fam != fam):
                continue
            if not knows(fam, name):
                if (fam, name) not in warned:
                    log.warning("unknown parameter %s for %s is skipped", name, fam)
                    warned.add((fam, name))
                continue
            vals = values.setdefault(name, [])
            if value not in vals:
                vals.append(value)
        names = list(values)
        combos = product(*[values[n] for n in names]) if names else [()]
        for combo in combos:
            candidates.append(Candidate(number, fam, tuple(zip(names, combo))))
            number += 1
    return candidates


def grid_from_dict(grid: Mapping[str, Mapping[str, Sequence[float]]]) -> list[Candidate]:
    """Candidates from ``{family: {param: [values]}}`` (families in dict order).

    Any parameter that the family's regressor has can vary: numbers, text or flags.
    """
    rows = [(fam, name, v) for fam, params in grid.items() for name, vals in params.items() for v in vals]
    rows += [(fam, None, None) for fam, params in grid.items() if not params]
    return expand_grid(rows, families=list(grid), knows=lambda family, name: make_regressor(family).hasParam(name))


# The selection job's default grid: two candidates per family.
DEFAULT_GRID = {
    "LinearRegression": {"elasticNetParam": [0.5, 1.0]},
    "GeneralizedLinearRegression": {"regParam": [0.5, 1.0]},
    "DecisionTreeRegressor": {"minInfoGain": [0.01, 0.3]},
}


def candidates_for(grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None,
                   params: Mapping[str, Sequence[float]] | None = None) -> list[Candidate]:
    """Candidates for every family.

    ``params`` is one grid given to every family, each taking the names it
    knows (others are skipped with a warning); ``grids`` gives each family its
    own grid; with neither, :data:`DEFAULT_GRID` is used.
    """
    if params is not None:
        return grid_from_dict({fam: dict(params) for fam in FAMILIES})
    return grid_from_dict(grids if grids is not None else DEFAULT_GRID)


def grid_rows(grids: DataFrame, grid_id: int) -> list[tuple[str | None, str | None, float | None]]:
    """Rows of one stored grid, in the order of :func:`in_grid_order`."""
    picked = grids.where(F.col("grid_id") == F.lit(grid_id)).select("family", "param_name", "param_value")
    return in_grid_order(tuple(r) for r in picked.collect())


def in_grid_order(rows: Iterable[tuple[str | None, str | None, float | None]]) -> list[tuple[str | None, str | None, float | None]]:
    """Rows of a stored grid sorted by parameter name (as :data:`FAMILY_PARAMS` lists them) and value.

    A table has no row order of its own, so candidates are numbered by this one.
    """
    names = list(dict.fromkeys(n for known in FAMILY_PARAMS.values() for n in known))
    return sorted(rows, key=lambda r: (names.index(r[1]) if r[1] in names else len(names), r[1] or "", r[2] is None, r[2] or 0.0))


@dataclass
class CandidateScore:
    """A candidate with its metrics on each fold."""

    candidate: Candidate
    fold_metrics: list[dict[str, Any]] = field(default_factory=list)

    def mean(self, metric: str) -> float:
        values = [m[metric] for m in self.fold_metrics]
        if any(v is None for v in values):
            return math.nan
        return float(sum(values) / len(values))


@dataclass
class Selection:
    """Result of a model selection: the refitted best model and every candidate's scores."""

    best: Candidate
    model: PipelineModel | None
    metric: str
    scores: list[CandidateScore]

    @property
    def larger_is_better(self) -> bool:
        return LARGER_IS_BETTER[self.metric]

    def score_of(self, candidate: Candidate) -> float:
        return next(s.mean(self.metric) for s in self.scores if s.candidate == candidate)

    @property
    def best_score(self) -> float:
        return self.score_of(self.best)


def formula_columns(df: DataFrame, formula: str) -> list[str]:
    """Columns of ``df`` that a formula names; all of them if it has a ``.`` term."""
    named = {n.strip("`") for n in re.findall(r"`[^`]+`|[^\s~+\-:*^()`]+", formula)}
    return [c for c in df.columns if c in named or "." in named]


def cross_validate(df: DataFrame, formula: str, candidates: Sequence[Candidate], folds: int = 2,
                   seed: int = 24, key: str | None = None, fold_col: str | None = None,
                   parallelism: int = 8, persist: bool = True) -> list[CandidateScore]:
    """Metrics of every candidate on every fold, fitted on the other folds.

    Folds come from ``fold_col`` if given, else from a hash of ``key``. Within a
    fold every candidate trains on the same rows, so the formula is fitted once
    per fold, the regressors are fitted concurrently on its output, and all
    candidates are scored in one aggregate over the fold's rows (one prediction
    column per candidate). With ``persist`` the input is cached for the duration
    and released afterwards; pass ``persist=False`` when the caller caches it.
    """
    if fold_col is None:
        if key is None:
            raise ValueError("cross-validation needs a row key or a fold column")
        df = assign_folds(df, folds, seed, key, name="__fold")
        fold_col = "__fold"
    df = df.select(*{c: None for c in [*formula_columns(df, formula), fold_col]})  # nothing else is cached
    data = df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df
    try:
        prepared = {}

        def prepare(k):
            train = data.where(F.col(fold_col) != k)
            shaper = formula_features(train, "label", formula).fit(train)
            prepared[k] = (shaper, shaper.transform(train).select("features", "label"))

        _run_all(prepare, list(range(folds)), parallelism)

        def fit(task):
            cand, k = task
            return cand, k, make_regressor(cand.family, cand.param_map(), seed).fit(prepared[k][1])

        fitted = _run_all(fit, [(c, k) for c in candidates for k in range(folds)], parallelism)

        def score(k):
            valid = prepared[k][0].transform(data.where(F.col(fold_col) == k))
            models = [(i, m) for i, (c, kk, m) in enumerate(fitted) if kk == k]
            for i, m in models:
                valid = m.setPredictionCol(f"__p{i}").transform(valid)
            aggs = [a for i, _ in models for a in _prefixed(metric_aggregates("label", f"__p{i}"), f"m{i}_")]
            row = valid.agg(*aggs).first().asDict()
            return [(fitted[i][0], {**{name: row[f"m{i}_{name}"] for name in ("rows", *METRICS)}, "fold": k})
                    for i, _ in models]

        results = [r for part in _run_all(score, list(range(folds)), parallelism) for r in part]
    finally:
        if persist:
            data.unpersist()
    scores = {c: CandidateScore(c) for c in candidates}
    for cand, row in results:
        scores[cand].fold_metrics.append(row)
    for s in scores.values():
        s.fold_metrics.sort(key=lambda m: m["fold"])
    return [scores[c] for c in candidates]


def _prefixed(aggs, prefix: str):
    return [a.alias(prefix + name) for a, name in zip(aggs, ("rows", *METRICS))]


def _run_all(fn, tasks, parallelism):
    if parallelism <= 1 or len(tasks) <= 1:
        return [fn(t) for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(fn, tasks))


def pick_best(scores: Sequence[CandidateScore], metric: str, nan_policy: str = "raise") -> Candidate:
    """Best mean score; scores that agree to four decimals count as equal, and the first candidate wins.

    An undefined (NaN) score is an error with ``nan_policy="raise"``; with
    ``"skip"`` such candidates are passed over (an error only if all are).
    """
    values = [s.mean(metric) for s in scores]
    bad = [s.candidate.label for s, v in zip(scores, values) if math.isnan(v)]
    if bad and (nan_policy == "raise" or len(bad) == len(values)):
        raise ValueError(f"cross-validated {metric} is undefined for {bad}")
    sign = 1.0 if LARGER_IS_BETTER[metric] else -1.0
    usable = [i for i, v in enumerate(values) if not math.isnan(v)]
    best = max(usable, key=lambda i: (round(sign * values[i], 4), -scores[i].candidate.number))
    return scores[best].candidate


def select_model(df: DataFrame, formula: str, candidates: Sequence[Candidate] | None = None,
                 folds: int = 2, metric: str = "r2", seed: int = 24, key: str | None = None,
                 fold_col: str | None = None, refit: bool = True, parallelism: int = 8,
                 persist: bool = True, grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None,
                 params: Mapping[str, Sequence[float]] | None = None, nan_policy: str = "raise") -> Selection:
    """Cross-validate all candidates on the same folds and refit the best on all of ``df``.

    Candidates are given, or built by :func:`candidates_for` from ``params``
    (one grid for every family) or ``grids`` (one per family), or the default
    grid. With ``persist`` the rows (with their folds) are cached for all fits
    and released afterwards; pass ``persist=False`` when the caller caches them.
    """
    if candidates is None:
        candidates = candidates_for(grids, params)
    if metric not in LARGER_IS_BETTER:
        raise ValueError(f"unknown metric {metric!r}")
    if fold_col is None:
        if key is None:
            raise ValueError("model selection needs a row key or a fold column")
        df = assign_folds(df, folds, seed, key, name="__fold")
        fold_col = "__fold"
    df = df.select(*{c: None for c in [*formula_columns(df, formula), fold_col]})  # nothing else is cached
    data = df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df
    try:
        scores = cross_validate(data, formula, candidates, folds, seed, fold_col=fold_col,
                                parallelism=parallelism, persist=False)
        best = pick_best(scores, metric, nan_policy)
        model = fit_model(data, formula, best.family, best.param_map(), seed) if refit else None
    finally:
        if persist:
            data.unpersist()
    return Selection(best, model, metric, scores)


def grid_search(df: DataFrame, formula: str, family: str, grid: Mapping[str, Sequence[float]] | None = None,
                folds: int = 2, metric: str = "r2", seed: int = 24, key: str | None = None,
                fold_col: str | None = None, parallelism: int = 8) -> Selection:
    """Cross-validate every point of one family's grid (names it does not know are skipped
    with a warning; an empty grid gives one default candidate) and refit the best."""
    candidates = grid_from_dict({family: dict(grid or {})})
    return select_model(df, formula, candidates, folds, metric, seed, key, fold_col,
                        parallelism=parallelism)


def leaderboard(selection: Selection, spark: SparkSession | None = None) -> DataFrame:
    """``(rank, candidate_no, family, params, label, metric, score)``, best first.

    Scores that agree to four decimals count as equal and keep grid order. The
    table is built in ``spark`` (the active session by default).
    """
    spark = spark or SparkSession.getActiveSession()
    sign = -1.0 if selection.larger_is_better else 1.0
    entries = [(s.candidate, s.mean(selection.metric)) for s in selection.scores]
    ordered = sorted(entries, key=lambda e: (sign * round(e[1], 4), e[0].number))
    rows = [(rank + 1, c.number, c.family, c.params_text, c.label, selection.metric, float(v))
            for rank, (c, v) in enumerate(ordered)]
    return spark.createDataFrame(
        rows, "rank int, candidate_no int, family string, params string, label string, metric string, score double")


def candidates_table(spark: SparkSession, grid_id: int, candidates: Sequence[Candidate]) -> DataFrame:
    """Candidates of one grid as ``(grid_id, candidate_no, family, params)`` rows."""
    rows = [(grid_id, c.number, c.family, c.params_text) for c in candidates]
    return spark.createDataFrame(rows, "grid_id bigint, candidate_no int, family string, params string")
