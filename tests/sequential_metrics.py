"""The plain definition of the booking metrics, one window after the other, for tests to compare with."""

import numpy as np
import pandas as pd

from clinicflow import config


def advance_metrics(
    state: tuple[int, int, int, int | None],
    seq: np.ndarray,
    ms: np.ndarray,
    kept: np.ndarray,
    hour_ms: int = config.HOUR_MS,
) -> tuple[pd.DataFrame, tuple[int, int, int, int | None]]:
    """Apply one chunk of messages (sorted by seq) to the metrics state.

    ``state`` is ``(total, window_start, window_count, max_ms)``; a window
    count of 0 means no window is open yet.  Returns the metrics rows of the
    kept messages and the next state.
    """
    total, ws, wc, mx = state
    now = np.maximum.accumulate(ms.astype(np.int64)) if len(ms) else ms.astype(np.int64)
    if mx is not None and len(now):
        now = np.maximum(now, mx)
    new_mx = int(now[-1]) if len(now) else mx
    k_seq = seq[kept]
    k_now = now[kept]
    n = len(k_now)
    starts = np.empty(n, dtype=np.int64)
    counts = np.empty(n, dtype=np.int64)
    i = 0
    while i < n:
        if wc == 0 or k_now[i] - ws > hour_ms:
            ws, wc = int(k_now[i]), 0
        j = int(np.searchsorted(k_now, ws + hour_ms, side="right"))
        starts[i:j] = ws
        counts[i:j] = wc + np.arange(1, j - i + 1)
        wc += j - i
        i = j
    totals = total + np.arange(1, n + 1, dtype=np.int64)
    hours = np.maximum(config.RATE_FLOOR_HOURS, (k_now - starts) / float(hour_ms))
    out = pd.DataFrame(
        {
            "seq": k_seq.astype(np.int64),
            "total_events": totals,
            "window_start": starts,
            "window_end": k_now.astype(np.int64),
            "window_count": counts,
            "avg_per_hour": counts / hours,
        }
    )
    return out, (total + n, ws, wc, new_mx)
