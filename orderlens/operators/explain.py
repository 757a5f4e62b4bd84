"""Feature attributions of a dense network by the DeepLIFT rescale rule (SHAP style).

For an input x and a background row b, every unit's multiplier is the ratio of its
output change to its input change between x and b (the slope where they coincide);
chaining multipliers from the output back to the inputs and multiplying by (x - b)
gives attributions that sum exactly to f(x) - f(b).  Averaging over the background
rows gives values summing to f(x) minus the mean background output.  Rows are
independent, so this is one Arrow-batched map over the table with the weights and the
(at most 100-row) background shipped to every task.
"""

from __future__ import annotations

import pickle

import numpy as np

from orderlens.operators.network import NetSpec, Scaler, _stack

TINY = 1e-9


def _layers(spec: NetSpec, params, X):
    zs, acts = [], [X]
    h = X
    n = len(params) // 2
    for li in range(n):
        z = h @ params[2 * li] + params[2 * li + 1]
        zs.append(z)
        h = np.maximum(z, 0.0) if li < n - 1 else (0.5 * (1.0 + np.tanh(0.5 * z)) if spec.output == "sigmoid" else z)
        acts.append(h)
    return zs, acts


def _slopes(zx, zb, ax, ab, flat) -> np.ndarray:
    """Output change over input change of each unit between every row and background row; `flat` where the inputs coincide."""
    dz, slope = zx[:, None, :] - zb[None, :, :], ax[:, None, :] - ab[None, :, :]
    same = np.abs(dz) <= TINY
    dz[same] = 1.0
    slope /= dz
    if same.any():
        slope[same] = np.broadcast_to(flat[:, None, :], slope.shape)[same]
    return slope


def deeplift(spec: NetSpec, params, X: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Attributions (rows of X x features), averaged over the background rows B."""
    zx, ax = _layers(spec, params, X)
    zb, ab = _layers(spec, params, B)
    # shapes: (n, m, units)
    if spec.output == "sigmoid":
        delta = _slopes(zx[-1], zb[-1], ax[-1], ab[-1], ax[-1] * (1 - ax[-1]))
    else:
        delta = np.ones((len(X), len(B), 1))
    for li in range(len(params) // 2 - 1, 0, -1):
        delta = delta @ params[2 * li].T
        delta *= _slopes(zx[li - 1], zb[li - 1], ax[li], ab[li], (zx[li - 1] > 0).astype(float))
    delta = delta @ params[0].T
    return np.einsum("nmi,nmi->ni", delta, X[:, None, :] - B[None, :, :]) / len(B)


def shap_fn(spec: NetSpec, params, scaler: Scaler, background_raw: np.ndarray, n_in: int, id_cols, chunk: int = 32):
    """mapInPandas function adding `shap` (array, one attribution per feature) to rows with `x`.

    So many rows at a time as keep their differences from the background in the processor's cache.
    """
    payload = pickle.dumps({"spec": spec, "params": params, "scaler": scaler, "bg": background_raw})

    def run(it):
        st = pickle.loads(payload)
        B = st["scaler"].apply(st["bg"])
        for pdf in it:
            if len(pdf) == 0:
                continue
            X = st["scaler"].apply(_stack(pdf["x"], n_in))
            parts = [deeplift(st["spec"], st["params"], X[s:s + chunk], B) for s in range(0, len(X), chunk)]
            A = np.concatenate(parts, axis=0)
            out = pdf[id_cols].copy()
            out["shap"] = list(A)
            yield out
    return run
