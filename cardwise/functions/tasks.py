"""Per-task pandas/numpy helpers used by ``applyInPandas`` and ``mapInPandas``.

This module is pickled by value, so executors run these functions without the
package being installed on them.
"""

from __future__ import annotations

import json
import re
import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCTION = "Production"


def serving_timeline(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sweep one name's stage events in time order, tracking each version's
    stage, and emit an interval whenever the highest Production version changes."""
    pdf = pdf.sort_values(["changed_at", "event_id"], kind="mergesort")
    stage: dict[int, str] = {}
    out = []
    serving, since = None, None
    for t, grp in pdf.groupby("changed_at", sort=True):
        for v, s in zip(grp["version"].tolist(), grp["stage"].tolist()):
            stage[int(v)] = s
        prod = [v for v, s in stage.items() if s == PRODUCTION]
        now = max(prod) if prod else None
        if now != serving:
            if serving is not None:
                out.append((serving, since, t))
            serving, since = now, t
    if serving is not None:
        out.append((serving, since, pd.NaT))
    name = pdf["name"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"name": pd.Series([name] * len(out), dtype=object),
                         "version": pd.Series([o[0] for o in out], dtype="int64"),
                         "from_ts": pd.Series([o[1] for o in out], dtype="datetime64[ns]"),
                         "to_ts": pd.Series([o[2] for o in out], dtype="datetime64[ns]")})


def pair_comoments(columns: list[str], means: list[float], with_last: bool = False):
    """A mapInPandas function emitting, once per task, the pairwise-complete
    co-moments of every column pair (a ≤ b): n, Σx, Σy, Σx², Σy², Σxy, all
    taken around the global means so that no precision is lost to large
    offsets (ids, amounts), and the range of either column over the shared rows.
    ``with_last`` leaves it at the pairs with the last column."""
    k = len(columns)
    mu = np.asarray(means, dtype="float64")
    second = np.array([k - 1]) if with_last else np.arange(k)
    pairs = np.nonzero(np.arange(k)[:, None] <= second)

    def run(batches):
        sums = np.zeros((6, k, len(second)))
        # Of the second columns over rows with each column, and the other way round.
        low_y, high_y = np.full((k, len(second)), np.inf), np.full((k, len(second)), -np.inf)
        low_x, high_x = (low_y.copy(), high_y.copy()) if with_last else (low_y.T, high_y.T)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            x0 = np.where(m, x - mu, 0.0)
            mf = m.astype("float64")
            y0, my = x0[:, second], mf[:, second]
            sums += np.stack([mf.T @ my, x0.T @ my, mf.T @ y0, (x0 * x0).T @ my, mf.T @ (y0 * y0), x0.T @ y0])
            for i in range(k):
                shared = x[m[:, i]][:, second]
                low_y[i] = np.fmin(low_y[i], np.fmin.reduce(shared, axis=0, initial=np.inf))
                high_y[i] = np.fmax(high_y[i], np.fmax.reduce(shared, axis=0, initial=-np.inf))
            if with_last:
                shared = x[m[:, -1]]
                low_x[:, 0] = np.fmin(low_x[:, 0], np.fmin.reduce(shared, axis=0, initial=np.inf))
                high_x[:, 0] = np.fmax(high_x[:, 0], np.fmax.reduce(shared, axis=0, initial=-np.inf))
        found = dict(zip(["n", "sx", "sy", "sxx", "syy", "sxy"], sums), low_x=low_x, high_x=high_x, low_y=low_y, high_y=high_y)
        yield pd.DataFrame({"a": pairs[0].astype("int32"), "b": second[pairs[1]].astype("int32"),
                            **{name: values[pairs] for name, values in found.items()}})
    return run


# Longer text or numbers stop the JVM's JSON readers in places; no valid number needs them.
LONG_VALUE = 1000


def _short(value):
    """A value of a transaction with long text cut down to what decides whether it is a number."""
    if isinstance(value, (list, dict)):
        return []
    if isinstance(value, float) and value in (float("inf"), float("-inf")):
        return "inf"
    if isinstance(value, str) and len(value) > LONG_VALUE:
        decimal = re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII)
        return str(float(value)) if decimal else "text"
    return value


def reread_requests(bodies: pd.Series) -> pd.Series:
    """Request bodies as plain JSON: of a repeated key the last value, of values at the top only
    the transactions, numbers as doubles. NULL for what is no JSON object."""
    def reread(body):
        if body is None:
            return None
        try:
            top = json.loads(body, parse_int=float)
        except (ValueError, RecursionError):
            return None
        if not isinstance(top, dict):
            return None
        items = top.get("transactions")
        if isinstance(items, list):
            items = [{k[:LONG_VALUE]: _short(v) for k, v in x.items()} if isinstance(x, dict) else 0 for x in items]
        elif items is not None:
            items = 0
        return json.dumps({"transactions": items} if "transactions" in top else {})

    return bodies.map(reread, na_action=None).astype(object)


class Trees(NamedTuple):
    """Nodes of several trees in one numbering, with the place of each tree's root. A leaf is its
    own child; otherwise values up to the threshold go left."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray, rows: int = 2048) -> np.ndarray:
        """The probability of class 1 for each row of features; half of its log-odds is the
        sum of the values where the row ends in each tree."""
        margin = np.empty(len(x))
        for at in range(0, len(x), rows):
            part = x[at:at + rows]
            node = np.tile(self.roots, (len(part), 1))
            while True:
                goes_left = np.take_along_axis(part, self.feature[node], axis=1) <= self.threshold[node]
                below = np.where(goes_left, self.left[node], self.right[node])
                if (below == node).all():
                    break
                node = below
            margin[at:at + rows] = self.value[node].sum(axis=1)
        return 1.0 / (1.0 + np.exp(-2.0 * margin))


def tree_probability(trees: Trees):
    """A pandas UDF's function: probabilities of rows given as arrays of features; NULL for NULL."""
    def score(inputs: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=inputs.index).astype(object).where(inputs.notna(), None)
        known = inputs.notna().to_numpy()
        if known.any():
            out[known] = trees.probability(np.stack(inputs[known].to_list()).astype("float64"))
        return out
    return score


def tree_probabilities(trees: Trees):
    """The same for a list of such arrays per row."""
    def score(inputs: pd.Series) -> pd.Series:
        rows = [row for x in inputs if x is not None for row in x]
        found = iter(trees.probability(np.stack(rows).astype("float64")).tolist() if rows else ())
        return pd.Series([None if x is None else [next(found) for _ in x] for x in inputs], index=inputs.index, dtype=object)
    return score


def count_quotes(batches):
    """Lines of file blocks, in order, with their number ``n`` in the block, the quotes in it before and
    after each, and the last line up to it with an even and with an odd number of quotes before it (-1: none).

    Which of the two began the line's record depends on the blocks before, which other tasks read."""
    block, n, quotes, last = None, 0, 0, [-1, -1]
    for batch in batches:
        of = list(zip(batch.column("file_name").to_pylist(), batch.column("block").to_pylist()))
        starts = [i for i in range(len(of)) if i == 0 or of[i] != of[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(of)]):
            if of[start] != block:
                block, n, quotes, last = of[start], 0, 0, [-1, -1]
            part = batch.slice(start, end - start)
            found = pc.count_substring(part.column("line"), '"').to_numpy(zero_copy_only=False).astype("int64")
            after = quotes + np.cumsum(found)
            before, numbers = after - found, n + np.arange(len(found))
            begun = [np.maximum(np.maximum.accumulate(np.where(before % 2 == odd, numbers, -1)), last[odd]) for odd in (0, 1)]
            n, quotes, last = n + len(found), int(after[-1]), [int(b[-1]) for b in begun]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (numbers, before, after, *begun))],
                                             [*part.schema.names, "n", "before", "after", "even", "odd"])


def resampled_differences(resamples: int, seed: int):
    """A function from the counted rows of one name to its metrics' differences between two versions
    and their 95 % intervals over resamples. ``parts`` are pairs of a fraud and another row, times two."""
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["fraud", "champion", "challenger", "size"])
        rows, parts, fraud, champion, challenger = (
            cells[c].to_numpy(dtype="float64") for c in ("rows", "parts", "fraud", "champion", "challenger"))
        n, frauds = rows.sum(), rows @ fraud
        both = 0 < frauds < n
        area = parts @ fraud / (2 * frauds * (n - frauds)) if both else np.nan
        mean = parts / rows / 2 / np.where(fraud == 1, n - frauds, frauds) if both else parts * np.nan

        def f1(counts, called):
            found = counts @ (called * fraud)
            return np.divide(2 * found, counts @ called + counts @ fraud, out=np.zeros(len(counts)), where=found > 0)

        def differences(counts):
            p = counts @ fraud
            q = counts.sum(axis=1) - p
            with np.errstate(divide="ignore", invalid="ignore"):
                areas = counts @ (mean * fraud) / p + counts @ (mean * (1 - fraud)) / q - area
            return np.stack([f1(counts, challenger) - f1(counts, champion), np.where((p > 0) & (q > 0), areas, np.nan)])

        draw = np.random.default_rng(seed)
        drawn = np.concatenate([differences(draw.multinomial(int(n), rows / n, size=min(500, resamples - at)).astype("float64"))
                                for at in range(0, resamples, 500)], axis=1)
        out = []
        for metric, delta, values in zip(["f1", "roc_auc"], [differences(rows[None, :])[0, 0], area], drawn):
            values = values[~np.isnan(values)]
            lower, upper = np.quantile(values, [0.025, 0.975]) if len(values) else (np.nan, np.nan)
            verdict = "better" if lower > 0 else "worse" if upper < 0 else "open"
            out.append((cells["name"].iloc[0], metric, *(None if np.isnan(v) else float(v) for v in (delta, lower, upper)), verdict))
        return pd.DataFrame(out, columns=["name", "metric", "delta", "lower", "upper", "verdict"])
    return run


def pool_ranges(batches):
    """Ranges of scores, sorted by model and score, pooled until the share of frauds rises from each
    to the next. Only the ranges of one model that may still be pooled are kept in memory."""
    columns = ["model", "low", "high", "rows", "frauds", "total"]
    model, kept = None, []
    for batch in batches:
        done = []
        for of, low, high, rows, frauds, total in zip(*(batch[c].tolist() for c in columns)):
            if of != model:
                done += [(model, *k) for k in kept]
                model, kept = of, []
            while kept and kept[-1][3] * rows >= frauds * kept[-1][2]:
                low, _, n, p, t = kept.pop()
                rows, frauds, total = rows + n, frauds + p, total + t
            kept.append((low, high, rows, frauds, total))
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([(model, *k) for k in kept], columns=columns)
